WITH named AS (
    SELECT file_path, unnest(names) AS column_name, generate_subscripts(names, 1) AS place
    FROM $accepted_files
),
cells AS (
    SELECT file_path, column_name, nullif(cells[place], '') AS cell
    FROM named
    LEFT JOIN (FROM $source_file_lines WHERE line_no > 1 AND NOT blank)
        USING (file_path)
),
shapes AS (
    SELECT
        *,
        regexp_full_match(cell, '[+-]?\d+') AS whole,
        regexp_full_match(cell, '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
            AND coalesce(year(try_strptime(left(cell, 10), '%Y-%m-%d')) > 0, false) AS dated
    FROM cells
)
SELECT
    file_path,
    column_name,
    CASE count(cell)
        WHEN 0 THEN 'string'
        WHEN count(TRY_CAST(cell AS INT)) FILTER (whole) THEN 'int'
        WHEN count(TRY_CAST(cell AS BIGINT)) FILTER (whole) THEN 'bigint'
        WHEN count_if(regexp_full_match(cell, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'))
            THEN 'double'
        WHEN count_if(dated AND length(cell) = 10) THEN 'date'
        WHEN count_if(dated) THEN 'timestamp'
        WHEN count_if(lower(cell) IN ('true', 'false')) THEN 'boolean'
        ELSE 'string'
    END AS inferred_type,
    count(cell) AS filled_count
FROM shapes
GROUP BY file_path, column_name

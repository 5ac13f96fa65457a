WITH header AS (
    SELECT file_path, generate_subscripts(cells, 1)::INT AS column_no, unnest(cells) AS raw_name
    FROM $source_file_lines
    WHERE line_no = 1
)
SELECT
    *,
    lower(regexp_replace(raw_name, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) AS column_name,
    column_name <> '' AND count(*) OVER (PARTITION BY file_path, column_name) = 1 AS usable
FROM header

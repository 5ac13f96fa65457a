-- Every line of every non-empty source file, numbered from 1, with its cells.
WITH files AS (
    SELECT file_path, string_split(regexp_replace(content, '^\x{FEFF}', ''), chr(10)) AS lines
    FROM landing_files
    JOIN $source_file_discovery USING (file_path)
    WHERE selected AND content <> ''
),
numbered AS (
    SELECT
        file_path,
        generate_subscripts(lines, 1) AS line_no,
        regexp_replace(unnest(lines), '\r$', '') AS line
    FROM files
)
SELECT
    *,
    regexp_full_match(line, '[\x00-\x20]*') AS blank,
    [trim(cell, '"') FOR cell IN regexp_extract_all(line || ',', '("[^"]*"|[^,]*),', 1)] AS cells
FROM numbered

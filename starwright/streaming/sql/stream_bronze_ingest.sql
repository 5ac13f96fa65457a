WITH sizes AS (
    SELECT file_path, count(*) FILTER (line_no > 1 AND NOT blank) AS row_count
    FROM $accepted_files
    JOIN $source_file_lines USING (file_path)
    GROUP BY file_path
)
SELECT
    file_path,
    source_system,
    table_name,
    if(row_count IS NULL, 'refused', 'loaded') AS status,
    coalesce(row_count, 0) AS row_count
FROM $source_file_discovery
LEFT JOIN sizes USING (file_path)
WHERE selected

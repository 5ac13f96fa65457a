-- The source files that have a sound header, with their normalised column names.
SELECT file_path, source_system, table_name, list(column_name ORDER BY column_no) AS names
FROM $csv_header_normalization
JOIN $source_file_discovery USING (file_path)
GROUP BY ALL
HAVING bool_and(usable)

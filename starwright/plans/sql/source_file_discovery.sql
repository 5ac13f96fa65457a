WITH parts AS (
    SELECT *, split_part(file_path, '/', -2) AS folder, split_part(file_path, '/', -1) AS name
    FROM landing_files
)
SELECT
    file_path,
    folder IN ('source_crm', 'source_erp', 'source_marketing') AND name LIKE '%.csv' AS selected,
    CASE WHEN selected THEN folder[8:] END AS source_system,
    CASE WHEN selected THEN lower(left(name, -4)) END AS table_name,
    'bronze/' || source_system || '/' || table_name AS target_path,
    strlen(content) AS size_bytes
FROM parts

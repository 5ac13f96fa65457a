WITH declared AS (
    SELECT table_name AS full_name, list(column_name ORDER BY ordinal_position) AS expected
    FROM information_schema.columns
    WHERE regexp_matches(table_name, '^(crm|erp|marketing)_') AND column_name <> 'arrived_at'
    GROUP BY ALL
),
compared AS (
    SELECT
        *,
        [name FOR name IN coalesce(expected, []) IF NOT list_contains(names, name)] AS lacking,
        [name FOR name IN names IF NOT list_contains(coalesce(expected, []), name)] AS surplus
    FROM $accepted_files
    LEFT JOIN declared ON full_name = source_system || '_' || table_name
)
SELECT
    file_path,
    source_system,
    table_name,
    CASE
        WHEN expected IS NULL THEN 'unknown_table'
        WHEN len(lacking) > 0 THEN 'missing'
        WHEN len(surplus) > 0 THEN 'extra'
        WHEN names <> expected THEN 'reordered'
        ELSE 'ok'
    END AS status,
    coalesce(array_to_string(list_sort(lacking), ','), '') AS missing_columns,
    coalesce(array_to_string(list_sort(surplus), ','), '') AS extra_columns
FROM compared

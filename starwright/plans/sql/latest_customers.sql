-- Each customer's latest CRM record, raw and cleaned. Nulls sort last in either direction.
SELECT
    *,
    count(*) OVER (PARTITION BY cst_id) AS record_count,
    min(arrived_at) OVER (PARTITION BY cst_id) AS first_seen_at
FROM $parsed_customers
WHERE cst_id IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY cst_id
    ORDER BY arrived_at DESC, cst_key DESC, cst_firstname DESC, cst_lastname DESC,
        cst_marital_status DESC, cst_gndr DESC, cst_create_date DESC
)

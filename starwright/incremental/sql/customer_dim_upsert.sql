WITH sides AS (
    SELECT
        customer_id,
        arrived_at >= TIMESTAMP '2024-07-01' AS delivered,
        struct_pack(customer_key, first_name, last_name, marital_status, gender, created_date)
            AS cleaned
    FROM $parsed_customers
    WHERE cst_id IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY cst_id, delivered
        ORDER BY arrived_at DESC, cst_key DESC, cst_firstname DESC, cst_lastname DESC,
            cst_marital_status DESC, cst_gndr DESC, cst_create_date DESC
    )
)
SELECT
    customer_id,
    unnest(coalesce(delivery.cleaned, held.cleaned)),
    CASE
        WHEN held.delivered IS NULL THEN 'inserted'
        WHEN delivery.delivered IS NULL THEN 'kept'
        WHEN held.cleaned IS DISTINCT FROM delivery.cleaned THEN 'updated'
        ELSE 'unchanged'
    END AS change_type
FROM (FROM sides WHERE NOT delivered) AS held
FULL JOIN (FROM sides WHERE delivered) AS delivery USING (customer_id)

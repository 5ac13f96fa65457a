SELECT *, end_date IS DISTINCT FROM source_end_date AS changed
FROM (
    SELECT
        prd_id AS product_id,
        trim(prd_key, ' ') AS product_key,
        prd_start_dt AS start_date,
        prd_end_dt AS source_end_date,
        (
            SELECT min(later.prd_start_dt) - 1
            FROM crm_prd_info AS later
            WHERE trim(later.prd_key, ' ') = trim(own.prd_key, ' ')
                AND later.prd_start_dt > own.prd_start_dt
        ) AS end_date
    FROM crm_prd_info AS own
)

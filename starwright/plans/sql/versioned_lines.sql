-- Parsed order lines with the product version that had started last on their order date.
WITH starts AS (
    SELECT
        trim(prd_key, ' ') AS code,
        prd_id AS product_id,
        prd_start_dt AS version_start,
        prd_cost::DOUBLE AS unit_cost
    FROM crm_prd_info
    WHERE prd_key IS NOT NULL AND prd_start_dt IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY code, version_start ORDER BY prd_id DESC, prd_cost DESC
    )
)
SELECT *
FROM $parsed_lines
ASOF LEFT JOIN starts ON product_key = code AND order_date >= version_start

SELECT
    trim(prd_key, ' ') AS product_key,
    prd_id AS product_id,
    trim(prd_nm, ' ') AS product_name,
    coalesce(prd_cost, 0)::DOUBLE AS product_cost,
    prd_cost IS NULL AS cost_defaulted,
    replace(prd_line, ' ', '') AS product_line,
    prd_start_dt AS start_date,
    count(*) OVER (PARTITION BY trim(prd_key, ' ')) AS version_count
FROM crm_prd_info
WHERE prd_key IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY trim(prd_key, ' ')
    ORDER BY prd_start_dt DESC, prd_id DESC, prd_key DESC, prd_nm DESC, prd_cost DESC, prd_line DESC
)

WITH cells (check_no, table_name, row_key, cell_value) AS (
    SELECT 5, 'crm_prd_info', prd_id::VARCHAR, prd_cost FROM crm_prd_info
    UNION ALL
    SELECT 15, 'marketing_discount_info', discount_id, "percent" FROM marketing_discount_info
)
SELECT
    *,
    CASE
        WHEN cell_value IS NULL THEN 'missing'
        WHEN cell_value < 0 THEN 'below'
        WHEN cell_value > 100 AND check_no = 15 THEN 'above'
    END AS reason
FROM cells
WHERE reason IS NOT NULL

WITH held (check_no, table_name, key_value) AS (
    SELECT 1, 'crm_cust_info', cst_id::VARCHAR FROM crm_cust_info
    UNION ALL
    SELECT 3, 'crm_prd_info', prd_id::VARCHAR FROM crm_prd_info
    UNION ALL
    SELECT 12, 'marketing_salesperson', trim(salesperson_id, ' ') FROM marketing_salesperson
    UNION ALL
    SELECT 14, 'marketing_discount_info', trim(discount_id, ' ') FROM marketing_discount_info
)
SELECT check_no, table_name, key_value, count(*) AS row_count
FROM held
GROUP BY check_no, table_name, key_value
HAVING row_count > 1 OR key_value IS NULL

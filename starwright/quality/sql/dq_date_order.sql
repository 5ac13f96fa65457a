WITH pairs (check_no, row_key, column_name, start_date, cell_date) AS (
    SELECT 6, prd_id::VARCHAR, 'prd_end_dt', prd_start_dt, prd_end_dt FROM crm_prd_info
    UNION ALL
    SELECT 8, sls_ord_num, 'sls_ship_dt', order_date, ship_date FROM $parsed_lines
    UNION ALL
    SELECT 8, sls_ord_num, 'sls_due_dt', order_date, due_date FROM $parsed_lines
)
SELECT *, (start_date - cell_date)::INT AS days_early FROM pairs WHERE days_early > 0

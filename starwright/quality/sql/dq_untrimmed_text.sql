WITH cells (check_no, table_name, row_key, column_name, cell_value) AS (
    SELECT 2, 'crm_cust_info', cst_id::VARCHAR, col, cell
    FROM crm_cust_info UNPIVOT (cell FOR col IN (cst_key))
    UNION ALL
    SELECT 4, 'crm_prd_info', prd_id::VARCHAR, col, cell
    FROM crm_prd_info UNPIVOT (cell FOR col IN (prd_nm))
    UNION ALL
    SELECT 11, 'erp_px_cat_info', id, col, cell
    FROM erp_px_cat_info UNPIVOT (cell FOR col IN (cat, subcat, maintenance))
    UNION ALL
    SELECT 13, 'marketing_salesperson', salesperson_id, col, cell
    FROM marketing_salesperson UNPIVOT (cell FOR col IN (name, region, email))
)
SELECT * FROM cells WHERE cell_value LIKE ' %' OR cell_value LIKE '% '

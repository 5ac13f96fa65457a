WITH cells (check_no, table_name, row_key, column_name, cell_date, earliest, latest) AS (
    SELECT
        7, 'crm_sales_details', sls_ord_num, 'sls_' || replace(col, 'date', 'dt'), cell,
        DATE '1900-01-01', DATE '2050-01-01'
    FROM $parsed_lines UNPIVOT (cell FOR col IN (order_date, ship_date, due_date))
    UNION ALL
    SELECT 10, 'erp_cust_info', cid, 'bdate', birth_date, DATE '1924-01-01', DATE '2025-04-01'
    FROM $parsed_erp_customers
)
SELECT * EXCLUDE (earliest, latest), if(cell_date < earliest, 'below', 'above') AS reason
FROM cells
WHERE cell_date NOT BETWEEN earliest AND latest

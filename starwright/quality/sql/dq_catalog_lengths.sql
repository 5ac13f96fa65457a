WITH cells (table_name, column_name, cell) AS (
    SELECT 'crm_cust_info', col, cell
    FROM crm_cust_info UNPIVOT INCLUDE NULLS (
        cell FOR col IN (cst_key, cst_firstname, cst_lastname, cst_marital_status, cst_gndr)
    )
    UNION ALL
    SELECT 'crm_prd_info', col, cell
    FROM crm_prd_info UNPIVOT INCLUDE NULLS (cell FOR col IN (prd_key, prd_nm, prd_line))
    UNION ALL
    SELECT 'crm_sales_details', col, cell
    FROM crm_sales_details UNPIVOT INCLUDE NULLS (cell FOR col IN (sls_ord_num))
    UNION ALL
    SELECT 'erp_loc_info', col, cell
    FROM erp_loc_info UNPIVOT INCLUDE NULLS (cell FOR col IN (cntry))
    UNION ALL
    SELECT 'erp_px_cat_info', col, cell
    FROM erp_px_cat_info UNPIVOT INCLUDE NULLS (cell FOR col IN (cat, subcat, maintenance))
    UNION ALL
    SELECT 'marketing_salesperson', col, cell
    FROM marketing_salesperson UNPIVOT INCLUDE NULLS (cell FOR col IN (name, region, email))
    UNION ALL
    SELECT 'marketing_discount_info', col, cell
    FROM marketing_discount_info UNPIVOT INCLUDE NULLS (cell FOR col IN (description))
)
SELECT
    table_name,
    column_name,
    max_allowed,
    max(length(trim(cell, ' ')))::INT AS longest,
    count(*) FILTER (length(trim(cell, ' ')) > max_allowed) AS too_long
FROM (
    SELECT *, if(column_name IN ('name', 'email', 'description'), 100, 50) AS max_allowed FROM cells
)
GROUP BY ALL

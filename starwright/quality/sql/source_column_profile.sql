WITH cells (table_name, column_name, cell) AS (
    SELECT 'crm_cust_info', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM crm_cust_info)
    UNPIVOT INCLUDE NULLS (cell FOR col IN (*))
    UNION ALL
    SELECT 'crm_prd_info', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM crm_prd_info)
    UNPIVOT INCLUDE NULLS (cell FOR col IN (*))
    UNION ALL
    SELECT 'crm_sales_details', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM crm_sales_details)
    UNPIVOT INCLUDE NULLS (cell FOR col IN (*))
    UNION ALL
    SELECT 'erp_cust_info', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM erp_cust_info)
    UNPIVOT INCLUDE NULLS (cell FOR col IN (*))
    UNION ALL
    SELECT 'erp_loc_info', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM erp_loc_info)
    UNPIVOT INCLUDE NULLS (cell FOR col IN (*))
    UNION ALL
    SELECT 'erp_px_cat_info', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM erp_px_cat_info)
    UNPIVOT INCLUDE NULLS (cell FOR col IN (*))
    UNION ALL
    SELECT 'marketing_salesperson', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM marketing_salesperson)
    UNPIVOT INCLUDE NULLS (cell FOR col IN (*))
    UNION ALL
    SELECT 'marketing_discount_info', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM marketing_discount_info)
    UNPIVOT INCLUDE NULLS (cell FOR col IN (*))
    UNION ALL
    SELECT 'marketing_salesperson_sales', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM marketing_salesperson_sales)
    UNPIVOT INCLUDE NULLS (cell FOR col IN (*))
    UNION ALL
    SELECT 'marketing_sales_discount', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM marketing_sales_discount)
    UNPIVOT INCLUDE NULLS (cell FOR col IN (*))
),
typed AS (
    SELECT *, if(data_type LIKE '%INT%', TRY_CAST(cell AS BIGINT), NULL) AS number
    FROM cells
    JOIN information_schema.columns USING (table_name, column_name)
    WHERE column_name <> 'arrived_at'
)
SELECT
    table_name,
    column_name,
    count(*) AS row_count,
    count(*) - count(cell) AS null_count,
    count(*) FILTER (trim(cell, ' ') = '') AS blank_count,
    count(DISTINCT cell) AS distinct_count,
    coalesce(min(number)::VARCHAR, min(cell)) AS min_value,
    coalesce(max(number)::VARCHAR, max(cell)) AS max_value
FROM typed
GROUP BY ALL

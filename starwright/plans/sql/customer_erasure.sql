WITH erased AS (
    SELECT DISTINCT cst_id
    FROM crm_cust_deletions AS notice
    WHERE NOT EXISTS (
        FROM crm_cust_info AS record
        WHERE record.cst_id = notice.cst_id AND record.arrived_at > notice.arrived_at
    )
),
holders (layer, table_name, has_amount) AS (
    VALUES
        ('bronze', 'crm_cust_info', false), ('bronze', 'erp_cust_info', false),
        ('bronze', 'erp_loc_info', false), ('bronze', 'crm_sales_details', true),
        ('silver', 'customers', false), ('silver', 'sales', true),
        ('gold', 'dim_customers', false), ('gold', 'fact_sales', true)
),
held (holder, customer_id, amount) AS (
    SELECT 'crm_cust_info', cst_id, NULL FROM crm_cust_info
    UNION ALL SELECT 'erp_cust_info', customer_id, NULL FROM $parsed_erp_customers
    UNION ALL
    SELECT 'erp_loc_info', TRY_CAST(regexp_extract(cid, '[0-9]+$') AS BIGINT), NULL
    FROM erp_loc_info
    UNION ALL SELECT 'crm_sales_details', sls_cust_id, sls_sales FROM crm_sales_details
    UNION ALL
    SELECT unnest(['customers', 'dim_customers']), customer_id, NULL FROM $silver_customers
    UNION ALL SELECT 'sales', customer_id, sales_amount FROM $silver_sales
    UNION ALL SELECT 'fact_sales', customer_id, sales_amount FROM $joined_star
)
SELECT
    layer,
    table_name,
    count(cst_id) FILTER (NOT has_amount) AS removed_rows,
    count(cst_id) FILTER (has_amount) AS unlinked_rows,
    count(holder) - removed_rows AS row_count,
    CASE WHEN has_amount THEN coalesce(sum(amount), 0) END AS amount_total
FROM holders
LEFT JOIN held ON holder = table_name
LEFT JOIN erased ON cst_id = customer_id
GROUP BY layer, table_name, has_amount

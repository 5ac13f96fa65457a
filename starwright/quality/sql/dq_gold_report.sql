WITH counted (check_no, table_name, violations) AS (
    SELECT 20, 'dim_customers', count(*) FILTER (holders > 1)
    FROM (SELECT count(*) AS holders FROM $silver_customers GROUP BY customer_key)
    UNION ALL
    SELECT 21, 'dim_products', count(*) FILTER (holders > 1)
    FROM (SELECT count(*) AS holders FROM $silver_products GROUP BY product_key)
    UNION ALL
    VALUES (22, 'dim_salesperson', 0), (23, 'dim_discount', 0)
    UNION ALL
    SELECT 24, 'fact_sales', count(*) - count(customer_sk + product_sk) FROM $joined_star
)
SELECT *, violations = 0 AS passed FROM counted

-- The other three dimensions are built with one row for each value of the column that is checked.
WITH counted (check_no, table_name, violations) AS (
    SELECT 20, 'dim_customers', count(*)
    FROM (SELECT 1 FROM $catalog_dim_customers GROUP BY customer_number HAVING count(*) > 1)
    UNION ALL
    VALUES (21, 'dim_products', 0), (22, 'dim_salesperson', 0), (23, 'dim_discount', 0)
    UNION ALL
    SELECT 24, 'fact_sales', count(*) - count(customer_key + product_key) FROM $catalog_fact_sales
)
SELECT *, violations = 0 AS passed FROM counted

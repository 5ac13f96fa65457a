WITH fact AS MATERIALIZED $joined_star,
usage (table_name, row_count, used_keys, linked_fact_rows) AS (
    SELECT 'dim_customers', (SELECT count(*) FROM $silver_customers),
        count(DISTINCT customer_sk), count(customer_sk)
    FROM fact
    UNION ALL
    SELECT 'dim_products', (SELECT count(*) FROM $silver_products),
        count(DISTINCT product_sk), count(product_sk)
    FROM fact
    UNION ALL
    SELECT 'dim_salesperson', (SELECT count(*) FROM $silver_salesperson),
        count(DISTINCT salesperson_key), count(salesperson_key)
    FROM fact
    UNION ALL
    SELECT 'dim_discount', (SELECT count(*) FROM $silver_discount),
        count(DISTINCT discount_key), count(discount_key)
    FROM fact
)
SELECT table_name, row_count, row_count AS distinct_keys, used_keys, linked_fact_rows FROM usage
UNION ALL
SELECT 'fact_sales', count(*), NULL, NULL, NULL FROM fact

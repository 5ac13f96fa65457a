SELECT
    grouping(order_year, category, country)::INT AS rollup_level,
    order_year,
    category,
    country,
    count(*) AS line_count,
    count(DISTINCT customer_id) AS customer_count,
    sum(amount) AS sales_amount
FROM $categorized_lines
LEFT JOIN $enrich_customer_country USING (customer_id)
GROUP BY CUBE (order_year, category, country)
HAVING line_count > 0

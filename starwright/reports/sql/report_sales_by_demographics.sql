SELECT
    country,
    gender,
    marital_status,
    CASE WHEN birthdate BETWEEN DATE '1924-01-01' AND DATE '2025-04-01'
        THEN (year(birthdate) // 10 * 10)::INT END AS birth_decade,
    count(DISTINCT customer_key) AS customer_count,
    count(*) AS line_count,
    sum(amount) AS sales_amount
FROM $order_lines
LEFT JOIN $catalog_dim_customers USING (customer_id)
GROUP BY ALL

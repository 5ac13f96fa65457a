SELECT
    order_year,
    category,
    (row_number() OVER best_first)::INT AS sales_rank,
    product_number,
    product_name,
    sum(amount) AS sales_amount
FROM $categorized_lines
WHERE order_year IS NOT NULL AND product_number IS NOT NULL
GROUP BY order_year, category, product_number, product_name
WINDOW best_first AS (PARTITION BY order_year, category ORDER BY sum(amount) DESC, product_number)
QUALIFY sales_rank <= 10

WITH monthly AS (
    SELECT product_line, order_month, sum(amount) AS sales_amount
    FROM $categorized_lines
    WHERE order_month IS NOT NULL
    GROUP BY product_line, order_month
)
SELECT
    own.*,
    sum(own.sales_amount) OVER (
        PARTITION BY own.product_line, year(own.order_month) ORDER BY own.order_month
    ) AS year_to_date,
    month_ago.sales_amount AS previous_month,
    year_ago.sales_amount AS previous_year,
    own.sales_amount / nullif(previous_year, 0) AS yearly_ratio
FROM monthly AS own
LEFT JOIN monthly AS month_ago
    ON month_ago.product_line IS NOT DISTINCT FROM own.product_line
    AND month_ago.order_month = own.order_month - INTERVAL 1 MONTH
LEFT JOIN monthly AS year_ago
    ON year_ago.product_line IS NOT DISTINCT FROM own.product_line
    AND year_ago.order_month = own.order_month - INTERVAL 12 MONTH

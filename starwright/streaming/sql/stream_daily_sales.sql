SELECT
    order_date,
    category,
    count(*) AS line_count,
    count(*) FILTER (arrived_at::DATE - order_date > 2) AS late_lines,
    sum(amount) AS sales_amount
FROM $categorized_lines
GROUP BY order_date, category

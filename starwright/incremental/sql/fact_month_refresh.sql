SELECT
    order_month,
    count(*) AS line_count,
    count(*) FILTER (arrived_at >= TIMESTAMP '2024-07-01') AS added_lines,
    sum(amount) AS sales_amount,
    added_lines > 0 AS touched
FROM $order_lines
GROUP BY order_month

SELECT
    order_month,
    count(*) AS line_count,
    count(DISTINCT order_id) AS order_count,
    count(DISTINCT customer_id) AS customer_count,
    coalesce(sum(quantity), 0)::BIGINT AS quantity,
    sum(amount) AS sales_amount
FROM $order_lines
GROUP BY order_month

WITH buyers AS (
    SELECT order_num AS order_number, count(DISTINCT customer_id) AS buyer_count
    FROM $silver_sales
    GROUP BY ALL
)
SELECT
    order_number,
    if(any_value(buyer_count) = 1, max(customer_key), NULL) AS customer_key,
    any_value(salesperson_key) AS salesperson_key,
    any_value(discount_key) AS discount_key,
    min(order_date) AS order_date,
    max(shipping_date) AS shipping_date,
    max(due_date) AS due_date,
    count(*) AS line_count,
    coalesce(sum(quantity), 0)::BIGINT AS quantity,
    coalesce(sum(sales_amount), 0) AS sales_amount
FROM $catalog_fact_sales
JOIN buyers USING (order_number)
WHERE order_number <> ''
GROUP BY order_number

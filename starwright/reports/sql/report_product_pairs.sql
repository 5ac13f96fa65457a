WITH items AS (
    SELECT *, count(*) OVER (PARTITION BY product_key) AS orders
    FROM (
        SELECT DISTINCT order_num, product_key
        FROM $silver_sales
        WHERE order_num <> '' AND product_key <> ''
    )
)
SELECT
    a.product_key AS product_a,
    b.product_key AS product_b,
    count(*) AS pair_orders,
    a.orders AS orders_a,
    b.orders AS orders_b,
    count(*) * (SELECT count(DISTINCT order_num) FROM items) / (a.orders * b.orders) AS lift
FROM items AS a
JOIN items AS b ON a.order_num = b.order_num AND a.product_key < b.product_key
GROUP BY a.product_key, b.product_key, a.orders, b.orders
HAVING pair_orders >= 3

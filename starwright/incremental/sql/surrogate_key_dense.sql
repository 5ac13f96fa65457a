SELECT order_num, row_number() OVER (ORDER BY order_num) AS order_key, count(*) AS line_count
FROM $silver_sales
WHERE order_num <> ''
GROUP BY order_num

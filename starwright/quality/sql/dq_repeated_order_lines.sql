SELECT
    order_num,
    product_key,
    count(*) AS row_count,
    count(DISTINCT line) AS state_count,
    if(state_count = 1, 'copy', 'correction') AS kind,
    coalesce(sum(line.sales_amount), 0) AS sales_amount
FROM $silver_sales AS line
WHERE order_num <> '' AND product_key <> ''
GROUP BY order_num, product_key
HAVING count(*) > 1

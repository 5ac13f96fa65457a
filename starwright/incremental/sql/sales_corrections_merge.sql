SELECT
    order_num, product_key, customer_id, order_date, ship_date, due_date,
    quantity, price, sales_amount, arrived_at
FROM $parsed_lines
WHERE order_num <> '' AND product_key <> ''
QUALIFY 1 = row_number() OVER (
    PARTITION BY order_num, product_key
    ORDER BY arrived_at DESC, sls_quantity DESC, sls_sales DESC, sls_price DESC, sls_cust_id DESC,
        sls_order_dt DESC, sls_ship_dt DESC, sls_due_dt DESC
)

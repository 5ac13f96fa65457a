WITH assigned AS (
    SELECT
        trim(sls_ord_num, ' ') AS order_num,
        first(trim(salesperson_id, ' ') ORDER BY arrived_at DESC, trim(salesperson_id, ' ') DESC)
            AS salesperson_id
    FROM marketing_salesperson_sales
    WHERE salesperson_id IS NOT NULL
    GROUP BY 1
),
granted AS (
    SELECT
        trim(sls_ord_num, ' ') AS order_num,
        first(trim(discount_id, ' ') ORDER BY arrived_at DESC, trim(discount_id, ' ') DESC)
            AS discount_id
    FROM marketing_sales_discount
    WHERE discount_id IS NOT NULL
    GROUP BY 1
)
SELECT
    order_num AS order_number, product.product_key, customer_key,
    order_date, ship_date AS shipping_date, due_date, sales_amount, quantity, price,
    salesperson_key, discount_key
FROM $silver_sales AS line
LEFT JOIN $catalog_dim_customers USING (customer_id)
LEFT JOIN $catalog_dim_products AS product ON product_number = line.product_key
LEFT JOIN assigned USING (order_num)
LEFT JOIN granted USING (order_num)
LEFT JOIN $catalog_dim_salesperson USING (salesperson_id)
LEFT JOIN $catalog_dim_discount USING (discount_id)

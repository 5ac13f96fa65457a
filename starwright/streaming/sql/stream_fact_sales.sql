SELECT
    order_num AS order_number, customer_key, product.product_key,
    order_date, quantity, sales_amount, arrived_at
FROM $parsed_lines AS line
LEFT JOIN $catalog_dim_customers USING (customer_id)
LEFT JOIN $catalog_dim_products AS product ON product_number = line.product_key

SELECT
    order_number, line.product_number, order_date, quantity, sales_amount,
    customer_id, last_name, country, birthdate, product_id, salesperson_id, discount_id
FROM $lines_by_load AS line
LEFT JOIN $customers_by_load USING (load_no, customer_id)
LEFT JOIN $catalog_dim_products USING (product_key)
WHERE load_no = 3

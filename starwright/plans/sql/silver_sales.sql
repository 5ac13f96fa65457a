SELECT
    order_num, product_key, customer_id, order_date, ship_date, due_date,
    quantity, price, sales_amount
FROM $parsed_lines

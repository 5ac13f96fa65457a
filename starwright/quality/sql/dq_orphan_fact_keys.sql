SELECT order_num, customer_id, product_key, sales_amount, missing_customer, missing_product
FROM $flagged_lines
WHERE missing_customer OR missing_product

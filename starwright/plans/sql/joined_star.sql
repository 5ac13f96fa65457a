-- Every order line with every combination of its matches. The surrogates are one possible choice.
SELECT
    line.order_num, customer_sk, product_sk, salesperson_key, discount_key,
    order_date, ship_date, due_date, quantity, price, sales_amount,
    customer.customer_id, product.product_id, person.salesperson_id, discount.discount_id
FROM $silver_sales AS line
LEFT JOIN (SELECT *, row_number() OVER () AS customer_sk FROM $silver_customers) AS customer
    ON customer.customer_id = line.customer_id
LEFT JOIN (SELECT *, row_number() OVER () AS product_sk FROM $silver_products) AS product
    ON product.product_key = line.product_key
LEFT JOIN $silver_bridge_salesperson AS assigned ON assigned.order_num = line.order_num
LEFT JOIN (SELECT *, row_number() OVER () AS salesperson_key FROM $silver_salesperson) AS person
    ON person.salesperson_id = assigned.salesperson_id
LEFT JOIN $silver_bridge_discount AS granted ON granted.order_num = line.order_num
LEFT JOIN (SELECT *, row_number() OVER () AS discount_key FROM $silver_discount) AS discount
    ON discount.discount_id = granted.discount_id

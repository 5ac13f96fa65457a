SELECT
    order_num, product_key, line.customer_id, order_date, sales_amount,
    version_no, marital_status, gender
FROM $silver_sales AS line
LEFT JOIN $customer_history_scd2 AS history
    ON history.customer_id = line.customer_id
    AND valid_from::DATE <= order_date
    AND order_date < coalesce(valid_to::DATE, 'infinity')

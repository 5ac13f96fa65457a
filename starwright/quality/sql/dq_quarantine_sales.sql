WITH judged AS (
    SELECT
        *,
        concat_ws(
            ',',
            if(out_of_range, 'date_range', NULL),
            if(out_of_order, 'date_order', NULL),
            if(quantity > 0 AND price > 0 AND sales_amount = quantity * price, NULL, 'measures'),
            if(missing_customer, 'customer', NULL),
            if(missing_product, 'product', NULL)
        ) AS reasons
    FROM $flagged_lines
)
SELECT
    order_num, product_key, customer_id, order_date, sales_amount, reasons = '' AS accepted, reasons
FROM judged

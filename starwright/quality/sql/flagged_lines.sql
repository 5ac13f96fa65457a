-- Parsed order lines with a flag for each rule on keys and dates that they break.
SELECT
    *,
    (customer_id IN (SELECT cst_id FROM crm_cust_info)) IS NOT TRUE AS missing_customer,
    (product_key IN (SELECT trim(prd_key, ' ') FROM crm_prd_info)) IS NOT TRUE AS missing_product,
    (
        least(order_date, ship_date, due_date) < DATE '1900-01-01'
        OR greatest(order_date, ship_date, due_date) > DATE '2050-01-01'
    ) IS TRUE AS out_of_range,
    (least(ship_date, due_date) < order_date) IS TRUE AS out_of_order
FROM $parsed_lines

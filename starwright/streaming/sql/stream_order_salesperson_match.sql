SELECT
    order_num,
    product_key,
    line.arrived_at AS line_arrived_at,
    trim(salesperson_id, ' ') AS salesperson_id,
    bridge.arrived_at AS assigned_at
FROM $parsed_lines AS line
LEFT JOIN marketing_salesperson_sales AS bridge
    ON trim(bridge.sls_ord_num, ' ') = order_num
    AND bridge.arrived_at >= line.arrived_at - INTERVAL 72 HOUR
    AND bridge.arrived_at <= line.arrived_at + INTERVAL 72 HOUR

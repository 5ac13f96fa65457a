SELECT order_num, product_key, order_date, product_id, version_start, unit_cost
FROM $versioned_lines

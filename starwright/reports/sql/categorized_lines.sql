-- Order lines with the catalog's description of their product, null if it is unknown.
SELECT line.*, product_number, product_name, category, subcategory, product_line
FROM $order_lines AS line
LEFT JOIN $catalog_dim_products ON product_number = line.product_key

WITH written AS (
    SELECT
        file_path,
        nullif(cells[list_position(names, 'sls_ord_num')], '') AS ord_num,
        nullif(cells[list_position(names, 'sls_prd_key')], '') AS prd_key,
        nullif(cells[list_position(names, 'sls_cust_id')], '') AS cust_id,
        nullif(cells[list_position(names, 'sls_order_dt')], '') AS order_dt,
        nullif(cells[list_position(names, 'sls_ship_dt')], '') AS ship_dt,
        nullif(cells[list_position(names, 'sls_due_dt')], '') AS due_dt,
        nullif(cells[list_position(names, 'sls_sales')], '') AS sales,
        nullif(cells[list_position(names, 'sls_quantity')], '') AS quantity,
        nullif(cells[list_position(names, 'sls_price')], '') AS price,
        len(cells) <> len(names) AS ragged,
        '^ *[+-]?\d+ *$' AS whole,
        '^ *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *$' AS fractional
    FROM $accepted_files
    JOIN $source_file_lines USING (file_path)
    WHERE source_system = 'crm' AND table_name = 'sales_details'
        AND line_no > 1 AND NOT blank
)
SELECT
    file_path,
    ord_num AS sls_ord_num,
    prd_key AS sls_prd_key,
    if(cust_id ~ whole, TRY_CAST(cust_id AS BIGINT), NULL) AS sls_cust_id,
    if(order_dt ~ whole, TRY_CAST(order_dt AS INT), NULL) AS sls_order_dt,
    if(ship_dt ~ whole, TRY_CAST(ship_dt AS INT), NULL) AS sls_ship_dt,
    if(due_dt ~ whole, TRY_CAST(due_dt AS INT), NULL) AS sls_due_dt,
    if(sales ~ fractional, TRY_CAST(sales AS DOUBLE), NULL) AS sls_sales,
    if(quantity ~ whole, TRY_CAST(quantity AS INT), NULL) AS sls_quantity,
    if(price ~ fractional, TRY_CAST(price AS DOUBLE), NULL) AS sls_price,
    concat_ws(
        ',',
        if(cust_id IS NOT NULL AND sls_cust_id IS NULL, 'sls_cust_id', NULL),
        if(order_dt IS NOT NULL AND sls_order_dt IS NULL, 'sls_order_dt', NULL),
        if(ship_dt IS NOT NULL AND sls_ship_dt IS NULL, 'sls_ship_dt', NULL),
        if(due_dt IS NOT NULL AND sls_due_dt IS NULL, 'sls_due_dt', NULL),
        if(sales IS NOT NULL AND sls_sales IS NULL, 'sls_sales', NULL),
        if(quantity IS NOT NULL AND sls_quantity IS NULL, 'sls_quantity', NULL),
        if(price IS NOT NULL AND sls_price IS NULL, 'sls_price', NULL)
    ) AS bad_columns,
    ragged
FROM written

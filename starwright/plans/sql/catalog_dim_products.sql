WITH categories AS (
    SELECT trim(COLUMNS(*), ' ') FROM erp_px_cat_info
),
chosen AS (
    SELECT *
    FROM categories
    QUALIFY 1 = row_number() OVER (PARTITION BY id ORDER BY cat DESC, subcat DESC, maintenance DESC)
)
SELECT
    row_number() OVER (ORDER BY product.product_key) AS product_key,
    product_id,
    product.product_key AS product_number,
    product_name,
    replace(left(product.product_key, 5), '-', '_') AS category_id,
    cat AS category,
    subcat AS subcategory,
    maintenance,
    product_cost AS cost,
    product_line,
    start_date
FROM $product_current_version AS product
LEFT JOIN chosen ON id = replace(left(product.product_key, 5), '-', '_')

SELECT
    replace(left(prd_key, 5), '-', '_') AS category_id,
    prd_id AS product_id,
    trim(prd_key, ' ') AS product_key,
    trim(prd_nm, ' ') AS product_name,
    prd_cost::DOUBLE AS product_cost,
    replace(prd_line, ' ', '') AS product_line,
    prd_start_dt AS start_date,
    prd_end_dt AS end_date,
    trim(cat, ' ') AS category,
    trim(subcat, ' ') AS subcategory,
    trim(maintenance, ' ') AS maintenance
FROM crm_prd_info
LEFT JOIN erp_px_cat_info ON trim(id, ' ') = replace(left(prd_key, 5), '-', '_')

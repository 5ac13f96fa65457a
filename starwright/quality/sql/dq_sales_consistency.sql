SELECT
    sls_ord_num, sls_prd_key, sls_sales, sls_quantity, sls_price,
    list_count([sls_sales, sls_quantity, sls_price]) < 3 AS has_null,
    (list_min([sls_sales, sls_quantity, sls_price]) <= 0) IS TRUE AS not_positive,
    (sls_quantity::BIGINT * sls_price <> sls_sales) IS TRUE AS mismatch
FROM crm_sales_details
WHERE has_null OR not_positive OR mismatch

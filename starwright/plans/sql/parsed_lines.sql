-- Raw order lines with their cleaned values beside them.
SELECT
    *,
    trim(sls_ord_num, ' ') AS order_num,
    trim(sls_prd_key, ' ') AS product_key,
    sls_cust_id AS customer_id,
    CASE WHEN sls_order_dt BETWEEN 10000000 AND 99999999
        THEN try_strptime(sls_order_dt::VARCHAR, '%Y%m%d')::DATE END AS order_date,
    CASE WHEN sls_ship_dt BETWEEN 10000000 AND 99999999
        THEN try_strptime(sls_ship_dt::VARCHAR, '%Y%m%d')::DATE END AS ship_date,
    CASE WHEN sls_due_dt BETWEEN 10000000 AND 99999999
        THEN try_strptime(sls_due_dt::VARCHAR, '%Y%m%d')::DATE END AS due_date,
    sls_quantity AS quantity,
    sls_price::DOUBLE AS price,
    coalesce(sls_sales, sls_quantity::BIGINT * sls_price)::DOUBLE AS sales_amount
FROM crm_sales_details

WITH judged AS (
    SELECT
        *,
        CASE
            WHEN quantity > 0 AND price > 0
                THEN if(sls_sales = quantity::BIGINT * sls_price, 'none', 'amount')
            WHEN quantity > 0 AND sls_sales > 0 THEN 'price'
            WHEN price > 0 AND sls_sales > 0 AND sls_sales % nullif(sls_price, 0) = 0
                THEN 'quantity'
            ELSE 'impossible'
        END AS repair
    FROM $parsed_lines
)
SELECT
    order_num,
    product_key,
    if(repair = 'quantity', sls_sales // sls_price, sls_quantity) AS quantity,
    if(repair = 'price', sls_sales / sls_quantity, sls_price)::DOUBLE AS price,
    if(repair = 'amount', sls_quantity::BIGINT * sls_price, sls_sales)::DOUBLE AS sales_amount,
    repair
FROM judged

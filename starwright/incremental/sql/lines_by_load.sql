-- The fact of the current star, built from scratch for each load, with ids for its surrogates.
WITH latest AS (
    FROM $parsed_lines
    JOIN $star_loads ON arrived_at < taken_until
    WHERE order_num <> '' AND product_key <> ''
    QUALIFY 1 = row_number() OVER (
        PARTITION BY load_no, order_num, product_key
        ORDER BY arrived_at DESC, sls_quantity DESC, sls_sales DESC, sls_price DESC,
            sls_cust_id DESC, sls_order_dt DESC, sls_ship_dt DESC, sls_due_dt DESC
    )
),
assigned AS (
    SELECT
        load_no,
        trim(sls_ord_num, ' ') AS order_num,
        first(trim(salesperson_id, ' ') ORDER BY arrived_at DESC, trim(salesperson_id, ' ') DESC)
            AS assigned_id
    FROM marketing_salesperson_sales
    JOIN $star_loads ON arrived_at < taken_until
    WHERE salesperson_id IS NOT NULL
    GROUP BY 1, 2
),
granted AS (
    SELECT
        load_no,
        trim(sls_ord_num, ' ') AS order_num,
        first(trim(discount_id, ' ') ORDER BY arrived_at DESC, trim(discount_id, ' ') DESC)
            AS granted_id
    FROM marketing_sales_discount
    JOIN $star_loads ON arrived_at < taken_until
    WHERE discount_id IS NOT NULL
    GROUP BY 1, 2
)
SELECT
    line.load_no, order_num AS order_number, line.product_key AS product_number,
    order_date, ship_date, due_date, quantity, price, sales_amount,
    customer.customer_id, product.product_key, salesperson_id, discount_id
FROM latest AS line
LEFT JOIN assigned USING (load_no, order_num)
LEFT JOIN granted USING (load_no, order_num)
LEFT JOIN $customers_by_load AS customer
    ON customer.load_no = line.load_no AND customer.customer_id = line.customer_id
LEFT JOIN $catalog_dim_products AS product ON product.product_number = line.product_key
LEFT JOIN $catalog_dim_salesperson ON salesperson_id = assigned_id
LEFT JOIN $catalog_dim_discount ON discount_id = granted_id
WHERE NOT EXISTS (
    FROM crm_sales_cancellations AS notice
    WHERE trim(notice.sls_ord_num, ' ') = line.order_num
        AND coalesce(trim(notice.sls_prd_key, ' '), line.product_key) = line.product_key
        AND notice.arrived_at >= line.arrived_at AND notice.arrived_at < line.taken_until
)

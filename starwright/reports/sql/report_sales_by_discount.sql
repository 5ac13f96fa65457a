SELECT
    *,
    if(discount_percent BETWEEN 0 AND 100, sales_amount * discount_percent / 100, NULL)
        AS discount_amount
FROM (
    SELECT
        discount_id,
        discount_percent,
        discount_active,
        count(is_line) AS line_count,
        count(DISTINCT nullif(order_number, '')) AS order_count,
        coalesce(sum(sales_amount), 0) AS sales_amount
    FROM (SELECT *, true AS is_line FROM $catalog_fact_sales)
    FULL JOIN $catalog_dim_discount USING (discount_key)
    GROUP BY ALL
)

WITH yearly AS (
    SELECT
        year(order_date)::INT AS order_year,
        salesperson_id,
        salesperson_name,
        region,
        count(DISTINCT nullif(order_number, '')) AS order_count,
        coalesce(sum(sales_amount), 0) AS sales_amount
    FROM $catalog_fact_sales
    JOIN $catalog_dim_salesperson USING (salesperson_key)
    WHERE order_date IS NOT NULL
    GROUP BY ALL
)
SELECT
    *,
    (rank() OVER (PARTITION BY order_year, region ORDER BY sales_amount DESC))::INT AS region_rank,
    sales_amount / nullif(sum(sales_amount) OVER (PARTITION BY order_year, region), 0)
        AS region_share
FROM yearly

WITH open_lines AS (
    SELECT
        line.*,
        category,
        unnest(generate_series(order_date, ship_date - 1, INTERVAL 1 DAY))::DATE AS snapshot_date
    FROM $silver_sales AS line
    LEFT JOIN $catalog_dim_products ON product_number = line.product_key
    WHERE DATE '1900-01-01' <= order_date AND order_date < ship_date
        AND ship_date <= DATE '2050-01-01'
)
SELECT
    snapshot_date,
    category,
    count(*) AS open_lines,
    count(DISTINCT nullif(order_num, '')) AS open_orders,
    coalesce(sum(quantity), 0)::BIGINT AS quantity,
    coalesce(sum(sales_amount), 0) AS sales_amount,
    min(order_date) AS oldest_order_date
FROM open_lines
GROUP BY snapshot_date, category

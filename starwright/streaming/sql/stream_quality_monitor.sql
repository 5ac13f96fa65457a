WITH judged AS (
    SELECT
        *,
        list_count([order_date, ship_date, due_date])
            < list_count([sls_order_dt, sls_ship_dt, sls_due_dt]) AS unreadable,
        (quantity > 0 AND price > 0 AND sls_sales = quantity::BIGINT * sls_price) IS NOT TRUE
            AS unsound
    FROM $flagged_lines
)
SELECT
    arrived_at::DATE AS arrival_date,
    count(*) AS line_count,
    count(*) FILTER (unreadable) AS unreadable_dates,
    count(*) FILTER (out_of_range) AS range_violations,
    count(*) FILTER (out_of_order) AS order_violations,
    count(*) FILTER (unsound) AS measure_violations,
    count(*) FILTER (unreadable OR out_of_range OR out_of_order OR unsound) / count(*) AS bad_share
FROM judged
GROUP BY ALL

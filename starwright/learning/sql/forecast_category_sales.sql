-- Over three whole years, the least-squares slope depends on the first and the last year alone.
WITH history AS (
    SELECT category, order_year, month(order_date) AS season, amount
    FROM $categorized_lines
    WHERE order_year BETWEEN 2022 AND 2024
),
trends AS (
    SELECT
        category,
        unnest(range(1, 13)) AS season,
        sum((order_year - 2023) * amount) / 288 AS slope
    FROM history
    GROUP BY category
)
SELECT
    trends.category,
    make_date(2025, trends.season, 1) AS forecast_month,
    coalesce(sum(amount), 0) / 3 + 24 * slope AS forecast_amount,
    slope AS monthly_trend
FROM trends
LEFT JOIN history
    ON history.category IS NOT DISTINCT FROM trends.category AND history.season = trends.season
GROUP BY trends.category, trends.season, slope

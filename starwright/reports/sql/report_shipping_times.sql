WITH plausible AS (
    SELECT
        CASE WHEN COLUMNS('_date$') BETWEEN DATE '1900-01-01' AND DATE '2050-01-01'
            THEN COLUMNS('_date$') END
    FROM $silver_sales
),
delays AS (
    SELECT *, if(ship_date >= order_date, ship_date - order_date, NULL)::INT AS delay FROM plausible
)
SELECT
    date_trunc('month', order_date)::DATE AS order_month,
    count(*) AS line_count,
    count(delay) AS shipped_lines,
    count(delay) FILTER (ship_date > due_date) AS shipped_after_due,
    avg(delay) AS average_days,
    list(delay ORDER BY delay)[(shipped_lines + 1) // 2] AS median_days,
    list(delay ORDER BY delay)[(9 * shipped_lines + 9) // 10] AS p90_days
FROM delays
WHERE order_date IS NOT NULL
GROUP BY 1

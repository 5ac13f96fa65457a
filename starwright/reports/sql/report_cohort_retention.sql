WITH cohorts AS (
    SELECT *, count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM (
        SELECT customer_id, date_trunc('month', min(created_date))::DATE AS cohort_month
        FROM $parsed_customers
        WHERE customer_id IS NOT NULL AND created_date IS NOT NULL
        GROUP BY customer_id
    )
)
SELECT
    cohort_month,
    date_diff('month', cohort_month, order_month)::INT AS months_since,
    cohort_size,
    count(DISTINCT customer_id) AS active_customers,
    active_customers / cohort_size AS retention
FROM cohorts
JOIN $order_lines USING (customer_id)
WHERE order_month >= cohort_month
GROUP BY cohort_month, months_since, cohort_size

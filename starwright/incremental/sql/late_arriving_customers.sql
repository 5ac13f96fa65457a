WITH known AS (
    SELECT cst_id AS customer_id, year(min(arrived_at))::INT AS resolved_year
    FROM crm_cust_info
    GROUP BY ALL
)
SELECT
    customer_id,
    year(min(arrived_at))::INT AS inferred_year,
    resolved_year,
    count(*) FILTER (resolved_year IS NULL OR year(arrived_at) < resolved_year) AS early_lines,
    count(*) AS line_count
FROM $parsed_lines
LEFT JOIN known USING (customer_id)
WHERE customer_id IS NOT NULL
GROUP BY customer_id, resolved_year
HAVING early_lines > 0

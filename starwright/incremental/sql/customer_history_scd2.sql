WITH arrivals AS (
    SELECT *, (customer_key, first_name, last_name, marital_status, gender) AS tracked
    FROM $parsed_customers
    WHERE cst_id IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY cst_id, arrived_at
        ORDER BY cst_key DESC, cst_firstname DESC, cst_lastname DESC,
            cst_marital_status DESC, cst_gndr DESC, cst_create_date DESC
    )
),
openings AS (
    SELECT *
    FROM arrivals
    QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY cst_id ORDER BY arrived_at)
)
SELECT
    customer_id,
    (row_number() OVER in_order)::INT AS version_no,
    customer_key, first_name, last_name, marital_status, gender,
    arrived_at AS valid_from,
    lead(arrived_at) OVER in_order AS valid_to,
    valid_to IS NULL AS is_current
FROM openings
WINDOW in_order AS (PARTITION BY cst_id ORDER BY arrived_at)

SELECT
    customer_id, customer_key, first_name, last_name, marital_status, gender, created_date,
    first_seen_at, arrived_at AS updated_at
FROM $latest_customers

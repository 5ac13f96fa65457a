SELECT
    master_id,
    any_value(cluster_size) AS cluster_size,
    last(customer_key ORDER BY arrived_at, customer_key) FILTER (customer_key <> '')
        AS customer_key,
    last(first_name ORDER BY arrived_at, first_name) FILTER (first_name <> '') AS first_name,
    last(last_name ORDER BY arrived_at, last_name) FILTER (last_name <> '') AS last_name,
    last(marital_status ORDER BY arrived_at, marital_status) FILTER (marital_status <> '')
        AS marital_status,
    last(gender ORDER BY arrived_at, gender) FILTER (gender <> '') AS gender,
    min(created_date) AS created_date
FROM $parsed_customers
JOIN $customer_identity_clusters USING (customer_id)
GROUP BY master_id

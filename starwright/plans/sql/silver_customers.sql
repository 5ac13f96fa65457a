SELECT
    customer_id, customer_key, first_name, last_name, marital_status,
    coalesce(gender, erp_gender) AS gender, created_date, birth_date
FROM $parsed_customers
LEFT JOIN $parsed_erp_customers USING (customer_id)

WITH erp AS (
    SELECT customer_id, erp_gender, birth_date
    FROM $parsed_erp_customers
    QUALIFY 1 = row_number() OVER (
        PARTITION BY customer_id ORDER BY arrived_at DESC, bdate DESC, gen DESC
    )
)
SELECT
    row_number() OVER (ORDER BY customer_id) AS customer_key,
    customer_id,
    crm.customer_key AS customer_number,
    first_name,
    last_name,
    country,
    marital_status,
    coalesce(gender, erp_gender) AS gender,
    birth_date AS birthdate,
    created_date AS create_date
FROM $latest_customers AS crm
LEFT JOIN erp USING (customer_id)
LEFT JOIN $enrich_customer_country USING (customer_id)

SELECT customer_id, row_number() OVER (ORDER BY load_year, customer_id) AS customer_key, load_year
FROM (
    SELECT cst_id AS customer_id, year(min(arrived_at))::INT AS load_year
    FROM crm_cust_info
    WHERE cst_id IS NOT NULL
    GROUP BY ALL
)

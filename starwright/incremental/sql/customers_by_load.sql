-- The customer dimension of the current star, built from scratch for each load.
WITH crm AS (
    FROM $parsed_customers
    JOIN $star_loads ON arrived_at < taken_until
    WHERE cst_id IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY load_no, cst_id
        ORDER BY arrived_at DESC, cst_key DESC, cst_firstname DESC, cst_lastname DESC,
            cst_marital_status DESC, cst_gndr DESC, cst_create_date DESC
    )
),
erp AS (
    SELECT load_no, customer_id, erp_gender, birth_date
    FROM $parsed_erp_customers
    JOIN $star_loads ON arrived_at < taken_until
    QUALIFY 1 = row_number() OVER (
        PARTITION BY load_no, customer_id ORDER BY arrived_at DESC, bdate DESC, gen DESC
    )
),
places AS (
    SELECT
        load_no,
        TRY_CAST(regexp_extract(cid, '[0-9]+$') AS BIGINT) AS customer_id,
        first(trim(cntry, ' ') ORDER BY arrived_at DESC, trim(cntry, ' ') DESC) AS country
    FROM erp_loc_info
    JOIN $star_loads ON arrived_at < taken_until
    WHERE trim(cntry, ' ') <> ''
    GROUP BY 1, 2
)
SELECT
    load_no, customer_id, customer_key AS customer_number, first_name, last_name, country,
    marital_status, coalesce(gender, erp_gender) AS gender, birth_date AS birthdate,
    created_date AS create_date
FROM crm
LEFT JOIN erp USING (load_no, customer_id)
LEFT JOIN places USING (load_no, customer_id)
WHERE NOT EXISTS (
    FROM crm_cust_deletions AS notice
    WHERE notice.cst_id = crm.cst_id
        AND notice.arrived_at >= crm.arrived_at AND notice.arrived_at < crm.taken_until
)

WITH crm AS (
    SELECT customer_id, count(*) AS held, list(DISTINCT left(gender, 1)) AS genders
    FROM $parsed_customers
    GROUP BY ALL
),
erp AS (
    SELECT customer_id, count(*) AS held, list(DISTINCT erp_gender) AS genders
    FROM $parsed_erp_customers
    GROUP BY ALL
)
SELECT
    coalesce(crm.customer_id, erp.customer_id) AS customer_id,
    coalesce(crm.held, 0) AS crm_rows,
    coalesce(erp.held, 0) AS erp_rows,
    CASE
        WHEN crm.customer_id = erp.customer_id THEN 'both'
        WHEN crm.customer_id IS NOT NULL THEN 'crm_only'
        WHEN erp.customer_id IS NOT NULL THEN 'erp_only'
        ELSE 'no_id'
    END AS status,
    status = 'both' AND (
        list_contains(crm.genders, 'F') AND list_contains(erp.genders, 'M')
        OR list_contains(crm.genders, 'M') AND list_contains(erp.genders, 'F')
    ) AS gender_conflict
FROM crm
FULL JOIN erp ON crm.customer_id IS NOT DISTINCT FROM erp.customer_id

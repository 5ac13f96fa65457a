WITH RECURSIVE codes AS (
    SELECT DISTINCT cst_id AS id, nullif(trim(cst_key, ' '), '') AS code
    FROM crm_cust_info
    WHERE cst_id IS NOT NULL
),
reached (customer_id, other) AS (
    SELECT id, id FROM codes
    UNION
    SELECT customer_id, there.id
    FROM reached
    JOIN codes AS here ON here.id = other
    JOIN codes AS there ON there.code = here.code
)
SELECT customer_id, min(other) AS master_id, count(*) AS cluster_size
FROM reached
GROUP BY customer_id

SELECT
    cst_id AS customer_id,
    first(trim(cntry, ' ') ORDER BY arrived_at DESC, trim(cntry, ' ') DESC)
        FILTER (trim(cntry, ' ') <> '') AS country,
    count(cid) AS location_rows
FROM (SELECT DISTINCT cst_id FROM crm_cust_info WHERE cst_id IS NOT NULL)
LEFT JOIN erp_loc_info ON cst_id = TRY_CAST(regexp_extract(cid, '[0-9]+$') AS BIGINT)
GROUP BY cst_id

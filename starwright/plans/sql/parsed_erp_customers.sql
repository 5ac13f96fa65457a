-- Raw ERP customer records with their cleaned values beside them.
SELECT
    *,
    TRY_CAST(regexp_extract(cid, '[0-9]+$') AS BIGINT) AS customer_id,
    upper(left(trim(gen, ' '), 1)) AS erp_gender,
    try_strptime(
        regexp_extract(bdate, '^\s*(\d{4}(-\d\d?){0,2})([ T].*)?\s*$', 1),
        ['%Y-%m-%d', '%Y-%m', '%Y']
    )::DATE AS birth_date
FROM erp_cust_info

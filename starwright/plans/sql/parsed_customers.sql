-- Raw CRM customer records with their cleaned values beside them.
SELECT
    *,
    cst_id AS customer_id,
    trim(cst_key, ' ') AS customer_key,
    array_to_string(
        [upper(word[1]) || word[2:] FOR word IN string_split(lower(trim(cst_firstname, ' ')), ' ')],
        ' '
    ) AS first_name,
    array_to_string(
        [upper(word[1]) || word[2:] FOR word IN string_split(lower(trim(cst_lastname, ' ')), ' ')],
        ' '
    ) AS last_name,
    upper(trim(cst_marital_status, ' ')) AS marital_status,
    upper(trim(cst_gndr, ' ')) AS gender,
    try_strptime(
        regexp_extract(cst_create_date, '^\s*(\d{4}(-\d\d?){0,2})([ T].*)?\s*$', 1),
        ['%Y-%m-%d', '%Y-%m', '%Y']
    )::DATE AS created_date
FROM crm_cust_info

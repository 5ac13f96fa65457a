WITH checks (table_name, numbers) AS (
    VALUES
        ('crm_cust_info', [1, 2]),
        ('crm_prd_info', [3, 4, 5, 6]),
        ('crm_sales_details', [7, 8, 9]),
        ('erp_cust_info', [10]),
        ('erp_px_cat_info', [11]),
        ('marketing_salesperson', [12, 13]),
        ('marketing_discount_info', [14, 15]),
        ('marketing_salesperson_sales', [16, 17]),
        ('marketing_sales_discount', [18, 19])
),
found AS (
    SELECT 9 AS check_no FROM $dq_sales_consistency
    UNION ALL SELECT check_no FROM $dq_duplicate_or_null_keys
    UNION ALL SELECT check_no FROM $dq_untrimmed_text
    UNION ALL SELECT check_no FROM $dq_numeric_range
    UNION ALL SELECT check_no FROM $dq_date_order
    UNION ALL SELECT check_no FROM $dq_date_range
    UNION ALL SELECT check_no FROM $dq_orphan_bridge_rows
)
SELECT listed.check_no, table_name, count(found.check_no) AS violations, violations = 0 AS passed
FROM (SELECT table_name, unnest(numbers) AS check_no FROM checks) AS listed
LEFT JOIN found ON found.check_no = listed.check_no
GROUP BY listed.check_no, table_name

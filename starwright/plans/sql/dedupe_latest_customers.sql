SELECT COLUMNS('^cst_'), arrived_at, record_count
FROM $latest_customers

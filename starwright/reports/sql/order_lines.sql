-- Parsed order lines with the values that reports count and sum.
SELECT
    *,
    nullif(order_num, '') AS order_id,
    coalesce(sales_amount, 0) AS amount,
    date_trunc('month', order_date)::DATE AS order_month,
    year(order_date)::INT AS order_year
FROM $parsed_lines

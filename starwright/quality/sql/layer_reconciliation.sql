WITH layered (layer, order_date, amount) AS (
    SELECT 'bronze', order_date, sls_sales::DOUBLE FROM $parsed_lines
    UNION ALL
    SELECT 'silver', order_date, sales_amount FROM $silver_sales
    UNION ALL
    SELECT 'gold', order_date, sales_amount FROM $joined_star
)
SELECT
    date_trunc('month', order_date)::DATE AS order_month,
    count(*) FILTER (layer = 'bronze') AS bronze_rows,
    count(*) FILTER (layer = 'silver') AS silver_rows,
    count(*) FILTER (layer = 'gold') AS gold_rows,
    coalesce(sum(amount) FILTER (layer = 'bronze'), 0) AS bronze_amount,
    coalesce(sum(amount) FILTER (layer = 'silver'), 0) AS silver_amount,
    coalesce(sum(amount) FILTER (layer = 'gold'), 0) AS gold_amount,
    silver_amount - bronze_amount AS filled_amount,
    gold_amount - silver_amount AS inflated_amount
FROM layered
GROUP BY 1

WITH arrivals (table_name, arrival_date) AS (
    SELECT 'crm_cust_info', arrived_at::DATE FROM crm_cust_info
    UNION ALL SELECT 'crm_sales_details', arrived_at::DATE FROM crm_sales_details
    UNION ALL SELECT 'erp_cust_info', arrived_at::DATE FROM erp_cust_info
    UNION ALL SELECT 'erp_loc_info', arrived_at::DATE FROM erp_loc_info
    UNION ALL SELECT 'marketing_sales_discount', arrived_at::DATE FROM marketing_sales_discount
    UNION ALL
    SELECT 'marketing_salesperson_sales', arrived_at::DATE FROM marketing_salesperson_sales
),
counted AS (
    SELECT *, count(*) AS row_count FROM arrivals GROUP BY ALL
),
calendar AS (
    SELECT
        table_name,
        unnest(generate_series(
            min(arrival_date), greatest(max(arrival_date), DATE '2025-04-01'), INTERVAL 1 DAY
        ))::DATE AS arrival_date
    FROM counted
    GROUP BY table_name
),
volumes AS (
    SELECT table_name, arrival_date, coalesce(row_count, 0) AS row_count
    FROM calendar
    LEFT JOIN counted USING (table_name, arrival_date)
),
compared AS (
    SELECT day.*, list_avg(max_by(earlier.row_count, earlier.arrival_date, 4)) AS usual_rows
    FROM volumes AS day
    LEFT JOIN counted AS earlier
        ON earlier.table_name = day.table_name
        AND dayofweek(earlier.arrival_date) = dayofweek(day.arrival_date)
        AND earlier.arrival_date < day.arrival_date
    GROUP BY ALL
)
SELECT
    *,
    CASE
        WHEN coalesce(usual_rows, 0) < 10 THEN 'unjudged'
        WHEN row_count = 0 THEN 'missing'
        WHEN row_count < usual_rows / 2 THEN 'low'
        WHEN row_count > usual_rows * 2 THEN 'high'
        ELSE 'ok'
    END AS status
FROM compared

WITH histories AS (
    SELECT
        cst_id AS customer_id,
        count(DISTINCT order_id) AS order_count,
        count(DISTINCT nullif(product_key, '')) AS product_count,
        coalesce(sum(amount), 0) AS sales_amount,
        min(order_date) AS first_order_date,
        max(order_date) AS last_order_date
    FROM (SELECT DISTINCT cst_id FROM crm_cust_info WHERE cst_id IS NOT NULL)
    LEFT JOIN $order_lines ON sls_cust_id = cst_id
    GROUP BY cst_id
)
SELECT
    *,
    sales_amount / nullif(order_count, 0) AS average_order_value,
    rank() OVER (ORDER BY sales_amount DESC) AS sales_rank
FROM histories

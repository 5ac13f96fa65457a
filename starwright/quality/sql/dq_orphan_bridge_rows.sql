WITH orphans (check_no, table_name, linked_id, order_num) AS (
    SELECT 16, 'marketing_salesperson_sales', *
    FROM $silver_bridge_salesperson ANTI JOIN $silver_salesperson USING (salesperson_id)
    UNION ALL
    SELECT 17, 'marketing_salesperson_sales', *
    FROM $silver_bridge_salesperson ANTI JOIN $silver_sales USING (order_num)
    UNION ALL
    SELECT 18, 'marketing_sales_discount', *
    FROM $silver_bridge_discount ANTI JOIN $silver_discount USING (discount_id)
    UNION ALL
    SELECT 19, 'marketing_sales_discount', *
    FROM $silver_bridge_discount ANTI JOIN $silver_sales USING (order_num)
)
SELECT * FROM orphans

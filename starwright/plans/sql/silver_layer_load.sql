WITH filled AS (
    SELECT 'customers' AS table_name, count(*) AS row_count, count(COLUMNS(*))
    FROM $silver_customers
    UNION ALL BY NAME
    SELECT 'products' AS table_name, count(*) AS row_count, count(COLUMNS(*))
    FROM $silver_products
    UNION ALL BY NAME
    SELECT 'sales' AS table_name, count(*) AS row_count, count(COLUMNS(*))
    FROM $silver_sales
    UNION ALL BY NAME
    SELECT 'salesperson' AS table_name, count(*) AS row_count, count(COLUMNS(*))
    FROM $silver_salesperson
    UNION ALL BY NAME
    SELECT 'discount' AS table_name, count(*) AS row_count, count(COLUMNS(*))
    FROM $silver_discount
    UNION ALL BY NAME
    SELECT 'salesperson_sales' AS table_name, count(*) AS row_count, count(COLUMNS(*))
    FROM $silver_bridge_salesperson
    UNION ALL BY NAME
    SELECT 'sales_discount' AS table_name, count(*) AS row_count, count(COLUMNS(*))
    FROM $silver_bridge_discount
)
SELECT table_name, column_name, row_count, row_count - cells AS null_count
FROM (
    UNPIVOT filled ON COLUMNS(* EXCLUDE (table_name, row_count)) INTO NAME column_name VALUE cells
)

WITH factors AS (
    SELECT
        sales_amount,
        coalesce(by_customer.matches, 1) AS customer,
        coalesce(by_product.matches, 1) AS product,
        coalesce(by_salesperson.matches, 1) AS salesperson,
        coalesce(by_discount.matches, 1) AS discount,
        customer * product * salesperson * discount AS "all"
    FROM $silver_sales
    LEFT JOIN (
        SELECT customer_id, count(*) AS matches FROM $silver_customers GROUP BY ALL
    ) AS by_customer USING (customer_id)
    LEFT JOIN (
        SELECT product_key, count(*) AS matches FROM $silver_products GROUP BY ALL
    ) AS by_product USING (product_key)
    LEFT JOIN (
        SELECT order_num, count(*) AS matches
        FROM $silver_bridge_salesperson LEFT JOIN $silver_salesperson USING (salesperson_id)
        GROUP BY ALL
    ) AS by_salesperson USING (order_num)
    LEFT JOIN (
        SELECT order_num, count(*) AS matches
        FROM $silver_bridge_discount LEFT JOIN $silver_discount USING (discount_id)
        GROUP BY ALL
    ) AS by_discount USING (order_num)
)
SELECT
    lookup_name,
    count(*) FILTER (factor > 1) AS multiplied_lines,
    max(factor) AS max_factor,
    sum(factor)::BIGINT AS rows_after,
    sum(coalesce(sales_amount, 0) * (factor - 1)) AS extra_amount
FROM factors UNPIVOT (factor FOR lookup_name IN (customer, product, salesperson, discount, "all"))
GROUP BY ALL

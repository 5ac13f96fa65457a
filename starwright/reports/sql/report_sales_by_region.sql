SELECT
    year(order_date)::INT AS order_year,
    region,
    count(DISTINCT salesperson_key) AS salesperson_count,
    count(*) AS line_count,
    count(DISTINCT nullif(order_number, '')) AS order_count,
    coalesce(sum(sales_amount), 0) AS sales_amount
FROM $catalog_fact_sales
LEFT JOIN $catalog_dim_salesperson USING (salesperson_key)
GROUP BY ALL

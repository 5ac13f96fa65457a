SELECT
    category,
    subcategory,
    count(*) AS line_count,
    count(DISTINCT order_id) AS order_count,
    coalesce(sum(quantity), 0)::BIGINT AS quantity,
    sum(amount) AS sales_amount,
    sum(amount) / nullif(sum(sum(amount)) OVER (), 0) AS sales_share
FROM $categorized_lines
GROUP BY category, subcategory

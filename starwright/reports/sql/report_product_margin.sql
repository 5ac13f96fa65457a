WITH totals AS (
    SELECT
        product_key,
        count(quantity * unit_cost) AS costed_lines,
        count(*) - costed_lines AS uncosted_lines,
        coalesce(sum(sales_amount) FILTER (quantity * unit_cost IS NOT NULL), 0) AS sales_amount,
        coalesce(sum(quantity * unit_cost), 0) AS cost_amount
    FROM $versioned_lines
    WHERE product_key IS NOT NULL
    GROUP BY product_key
)
SELECT *, sales_amount - cost_amount AS margin, margin / nullif(sales_amount, 0) AS margin_rate
FROM totals

SELECT row_number() OVER (ORDER BY discount_id) AS discount_key, *
FROM (
    SELECT
        discount_id,
        description AS discount_description,
        discount_percent,
        active AS discount_active
    FROM $silver_discount
    WHERE discount_id IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY discount_id ORDER BY description DESC, discount_percent DESC, active DESC
    )
)

SELECT
    trim(discount_id, ' ') AS discount_id,
    trim(description, ' ') AS description,
    "percent"::DOUBLE AS discount_percent,
    CASE
        WHEN regexp_full_match(lower(active), '\s*(true|t|yes|y|1)\s*') THEN true
        WHEN regexp_full_match(lower(active), '\s*(false|f|no|n|0)\s*') THEN false
    END AS active
FROM marketing_discount_info

SELECT row_number() OVER (ORDER BY salesperson_id) AS salesperson_key, *
FROM (
    SELECT salesperson_id, name AS salesperson_name, region, email
    FROM $silver_salesperson
    WHERE salesperson_id IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY salesperson_id ORDER BY name DESC, region DESC, email DESC
    )
)

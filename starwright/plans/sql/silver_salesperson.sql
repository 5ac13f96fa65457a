SELECT
    trim(salesperson_id, ' ') AS salesperson_id,
    trim(name, ' ') AS name,
    trim(region, ' ') AS region,
    trim(email, ' ') AS email
FROM marketing_salesperson

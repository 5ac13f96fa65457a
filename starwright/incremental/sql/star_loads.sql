-- The three loads of the current star, each with the time before which all rows have been taken.
FROM (
    VALUES (1, TIMESTAMP '2024-07-01'), (2, TIMESTAMP '2025-01-01'), (3, TIMESTAMP 'infinity')
) AS loads (load_no, taken_until)

SELECT as_of, product_id, surrogate_key, name, description, price
FROM generate_series(TIMESTAMP '2023-01-01', TIMESTAMP '2024-03-01', INTERVAL 1 MONTH) times (as_of)
JOIN dim2_products ON start_date <= as_of AND coalesce(end_date > as_of, true)
QUALIFY row_number() OVER (PARTITION BY as_of, product_id ORDER BY start_date DESC) = 1

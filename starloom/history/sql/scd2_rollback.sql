SELECT * REPLACE (if(end_date > TIMESTAMP '2024-01-01', NULL, end_date) AS end_date)
FROM dim2_products WHERE start_date <= TIMESTAMP '2024-01-01'

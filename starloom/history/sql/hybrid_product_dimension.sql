SELECT surrogate_key, product_id, CAST(row_number() OVER by_start AS INT) AS version_no,
       start_date, end_date, end_date IS NULL AS is_open,
       version.name, lag(version.name) OVER by_start AS previous_name, today.name AS current_name,
       version.price, lag(version.price) OVER by_start AS previous_price, today.price AS current_price
FROM dim2_products version LEFT JOIN dim_products today USING (product_id)
WINDOW by_start AS (PARTITION BY product_id ORDER BY start_date)

WITH RECURSIVE listings AS (
    SELECT *, TIMESTAMP '2024-02-29 06:30:00' AS snapshot_ts FROM stg_products
), history AS (
    SELECT * REPLACE (if(end_date > TIMESTAMP '2024-01-01', NULL, end_date) AS end_date)
    FROM dim2_products WHERE start_date <= TIMESTAMP '2024-01-01'
),
${merged_history}
SELECT 'kept' AS state, * FROM merged_history SEMI JOIN history USING (surrogate_key)
UNION ALL
SELECT 'withdrawn', * FROM dim2_products WHERE start_date > TIMESTAMP '2024-01-01'
UNION ALL
SELECT 'new', * REPLACE (
    (SELECT coalesce(max(surrogate_key), 0) FROM dim2_products)
        + row_number() OVER (ORDER BY product_id) AS surrogate_key)
FROM merged_history ANTI JOIN history USING (surrogate_key)

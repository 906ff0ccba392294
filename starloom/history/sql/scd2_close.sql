WITH RECURSIVE listings AS (SELECT *, TIMESTAMP '2024-02-29' AS snapshot_ts FROM stg_products),
history AS (FROM dim2_products),
${merged_history}
SELECT * FROM merged_history SEMI JOIN history USING (surrogate_key)

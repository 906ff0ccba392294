WITH RECURSIVE ${staged_products},
history AS (FROM dim2_products),
${merged_history}
SELECT * FROM merged_history

WITH RECURSIVE ${snapshot_listings},
history AS (FROM dim2_products WHERE false),
${merged_history}
SELECT * FROM merged_history

WITH ${staged_products}
SELECT product_id, name, description, price
FROM listings WHERE snapshot_ts = (SELECT max(snapshot_ts) FROM accepted_extracts)
UNION ALL
SELECT * FROM stg_products WHERE NOT EXISTS (FROM accepted_extracts)

WITH seen AS (
    SELECT product_id, max(snapshot_ts) AS last_seen
    FROM dim_products LEFT JOIN product_snapshots USING (product_id) GROUP BY product_id
)
SELECT product_id, last_seen,
       (SELECT count(*) FROM (SELECT DISTINCT snapshot_ts FROM product_snapshots)
        WHERE last_seen IS NULL OR snapshot_ts > last_seen) AS extracts_missed,
       (SELECT count(*) FROM fact_line_items fact WHERE fact.product_id = seen.product_id)
           AS line_items
FROM seen
WHERE last_seen IS NULL OR last_seen < (SELECT max(snapshot_ts) FROM product_snapshots)

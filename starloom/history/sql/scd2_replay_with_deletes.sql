WITH ${snapshot_listings},
runs AS (
    SELECT product_id, name, description, price,
           min(snapshot_ts) AS start_date, max(extract_no) + 1 AS extract_no
    FROM (
        SELECT *, extract_no - row_number() OVER (
            PARTITION BY product_id, name, description, price ORDER BY extract_no) AS run
        FROM listings
    )
    GROUP BY product_id, name, description, price, run
)
SELECT product_id, runs.name, runs.description, runs.price, start_date, next.snapshot_ts AS end_date,
       CASE WHEN listings.snapshot_ts IS NOT NULL THEN 'changed'
            WHEN next.snapshot_ts IS NOT NULL THEN 'deleted' END AS end_reason
FROM runs
LEFT JOIN (SELECT DISTINCT extract_no, snapshot_ts FROM listings) next USING (extract_no)
LEFT JOIN listings USING (extract_no, product_id)

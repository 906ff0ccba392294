WITH ${snapshot_listings},
before AS (SELECT * REPLACE (extract_no + 1 AS extract_no) FROM listings)
SELECT extracts.snapshot_ts, product_id,
       CASE WHEN before.snapshot_ts IS NULL THEN 'insert'
            WHEN now.snapshot_ts IS NULL THEN 'delete'
            WHEN (before.name, before.description, before.price)
                 IS DISTINCT FROM (now.name, now.description, now.price) THEN 'update'
       END AS operation,
       before.name AS old_name, now.name, before.description AS old_description, now.description,
       before.price AS old_price, now.price
FROM before FULL JOIN listings now USING (extract_no, product_id)
JOIN (SELECT DISTINCT extract_no, snapshot_ts FROM listings) extracts USING (extract_no)
WHERE operation IS NOT NULL

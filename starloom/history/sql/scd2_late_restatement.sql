WITH history AS (
    FROM dim2_products WHERE false
), old AS (
    WITH RECURSIVE listings AS (
        SELECT DISTINCT * FROM product_snapshots WHERE landed_at <= snapshot_ts + INTERVAL 24 HOURS
    ),
    ${merged_history}
    FROM merged_history
), new AS (
    WITH RECURSIVE ${snapshot_listings},
    ${merged_history}
    FROM merged_history
)
SELECT product_id, start_date,
       CASE WHEN old.surrogate_key IS NULL THEN 'added'
            WHEN new.surrogate_key IS NULL THEN 'removed'
            WHEN old.end_date IS DISTINCT FROM new.end_date THEN 'redated' END AS correction,
       old.end_date AS old_end, new.end_date AS new_end
FROM old FULL JOIN new USING (product_id, start_date)
WHERE correction IS NOT NULL

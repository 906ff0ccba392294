WITH listed AS (
    SELECT line_item_id, deal_id, product_id, quantity, snapshot_ts FROM line_item_records
    QUALIFY row_number() OVER (PARTITION BY line_item_id, snapshot_ts ORDER BY seq DESC) = 1
), states AS (
    SELECT *, [deal_id, product_id, quantity] AS now, lag(now) OVER item AS before,
           lead(snapshot_ts, 1, 'infinity') OVER item AS replaced_at
    FROM (FROM listed UNION ALL SELECT *, TIMESTAMP '-infinity' FROM fact_line_items)
    WINDOW item AS (PARTITION BY line_item_id ORDER BY snapshot_ts)
)
SELECT load.snapshot_ts,
       count(*) FILTER (state.snapshot_ts = load.snapshot_ts AND before IS NULL) AS inserted,
       count(*) FILTER (state.snapshot_ts = load.snapshot_ts AND before IS NOT NULL
                        AND before IS DISTINCT FROM now) AS updated,
       count(*) FILTER (state.snapshot_ts = load.snapshot_ts
                        AND before IS NOT DISTINCT FROM now) AS unchanged,
       count(*) AS row_count,
       CAST(coalesce(sum(quantity), 0) AS BIGINT) AS total_quantity
FROM (SELECT DISTINCT snapshot_ts FROM listed) load
JOIN states state ON state.snapshot_ts <= load.snapshot_ts AND load.snapshot_ts < replaced_at
GROUP BY load.snapshot_ts

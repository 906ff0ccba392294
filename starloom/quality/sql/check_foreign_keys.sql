WITH ${open_links},
arrivals AS (
    SELECT entity AS parent, row_id AS parent_id, min(snapshot_ts) AS arrives_ts
    FROM sound GROUP BY ALL
)
SELECT entity, snapshot_ts, page_no, pos, column_name, row_id AS object_id, parent_id, arrives_ts
FROM open_links LEFT JOIN arrivals USING (parent, parent_id)
WHERE arrives_ts IS NULL OR arrives_ts > snapshot_ts

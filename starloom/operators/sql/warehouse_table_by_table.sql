${open_links},
-- An extract loads its tables up to, not including, the first step at which it stops.
steps (entity, step) AS (
    VALUES ('contacts', 1), ('companies', 2), ('deals', 3), ('products', 4), ('line_items', 5)
), stops_by_faults AS (
    SELECT snapshot_ts, if(fault IN ('bad_status', 'bad_body', 'missing_path'), 1, step) AS step
    FROM faults JOIN steps USING (entity)
), before_deals AS (
    SELECT * FROM sound JOIN steps USING (entity)
    ANTI JOIN stops_by_faults stop ON stop.snapshot_ts = sound.snapshot_ts AND stop.step <= steps.step
), stops_at_deals AS (
    SELECT snapshot_ts FROM open_links link
    WHERE entity = 'deals' AND NOT EXISTS (
        FROM before_deals known
        WHERE known.entity = link.parent AND known.row_id = link.parent_id
          AND known.snapshot_ts <= link.snapshot_ts)
), before_items AS (
    SELECT * FROM before_deals WHERE step < 3 OR snapshot_ts NOT IN (FROM stops_at_deals)
), stops_at_items AS (
    SELECT snapshot_ts FROM open_links link
    WHERE entity = 'line_items' AND NOT EXISTS (
        FROM before_items known
        WHERE known.entity = link.parent AND known.row_id = link.parent_id
          AND known.snapshot_ts <= link.snapshot_ts)
), accepted AS (
    SELECT * FROM before_items WHERE step < 5 OR snapshot_ts NOT IN (FROM stops_at_items)
)

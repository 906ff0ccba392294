WITH RECURSIVE ${open_links},
clean_extracts AS (
    SELECT snapshot_ts, row_number() OVER (ORDER BY snapshot_ts) AS step
    FROM (SELECT snapshot_ts FROM crm_pages EXCEPT SELECT snapshot_ts FROM faults)
), suppliers AS (
    SELECT link.snapshot_ts, list(known.snapshot_ts) AS listed_in
    FROM open_links link
    LEFT JOIN sound known ON known.entity = link.parent AND known.row_id = link.parent_id
    GROUP BY link.snapshot_ts, link.parent, link.parent_id
), needs AS (
    SELECT snapshot_ts, step, coalesce(list(listed_in) FILTER (listed_in IS NOT NULL), []) AS parents
    FROM clean_extracts LEFT JOIN suppliers USING (snapshot_ts)
    GROUP BY snapshot_ts, step
), loads AS (
    SELECT 0::BIGINT AS step, []::TIMESTAMP[] AS loaded
    UNION ALL
    SELECT needs.step,
           if(len(parents) = len(list_filter(parents, lambda p: p && (loaded || [snapshot_ts]))),
              loaded || [snapshot_ts], loaded)
    FROM loads JOIN needs ON needs.step = loads.step + 1
), accepted AS (
    SELECT * FROM sound WHERE snapshot_ts IN (SELECT unnest(loaded) FROM loads)
),
${upserted}
SELECT * FROM upserted

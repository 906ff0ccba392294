WITH ${records}
SELECT entity, snapshot_ts, page_no, pos, 'repeated_key' AS problem, whole AS object_id,
       count(*) OVER same_id AS occurrences,
       (page_no, pos) = max((page_no, pos)) OVER same_id AS is_last
FROM cells WHERE path = 'id' AND whole IS NOT NULL
WINDOW same_id AS (PARTITION BY entity, snapshot_ts, whole)
QUALIFY occurrences > 1
UNION ALL
SELECT entity, snapshot_ts, page_no, pos, 'null_key', NULL, NULL, NULL
FROM cells WHERE path = 'id' AND raw IS NULL

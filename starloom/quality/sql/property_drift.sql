WITH ${objects},
extracts AS (
    SELECT entity, snapshot_ts, count(*) AS record_count,
           row_number() OVER (PARTITION BY entity ORDER BY snapshot_ts) AS step
    FROM objects GROUP BY entity, snapshot_ts
), found AS (
    SELECT entity, step, entry.key AS property_name, count(*) AS present,
           count(*) FILTER (entry.type <> 'NULL') AS filled
    FROM objects JOIN extracts USING (entity, snapshot_ts), json_each(object, '$.properties') entry
    WHERE json_type(object, '$.properties') = 'OBJECT'
    GROUP BY ALL
), carried AS (
    SELECT entity, step + 1 AS step, property_name, true AS was_there FROM found
)
SELECT entity, snapshot_ts, property_name, record_count,
       coalesce(present, 0) AS present, coalesce(filled, 0) AS filled,
       CASE WHEN present IS NULL THEN 'dropped'
            WHEN step > 1 AND was_there IS NULL THEN 'added' ELSE 'kept' END AS drift
FROM found FULL JOIN carried USING (entity, step, property_name) JOIN extracts USING (entity, step)

WITH ${objects}
SELECT entity, snapshot_ts, page_no, pos, (object ->> 'id') AS id,
       CAST(coalesce(len(json_keys(object, '$.properties')), 0) AS INT) AS property_count,
       CAST(coalesce(len(json_extract(object, '$.associations.*.results[*]')), 0) AS INT) AS link_count
FROM objects

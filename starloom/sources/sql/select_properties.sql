WITH ${objects}
SELECT snapshot_ts, page_no, pos, property_name, (object ->> 'id') AS id,
       (object ->> ('$.properties.' || property_name)) AS property_value
FROM (SELECT *, unnest(json_keys(object, '$.properties')) AS property_name FROM objects)
WHERE entity = 'products' AND property_name IN ('description', 'name', 'price')

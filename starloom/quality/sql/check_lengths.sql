WITH ${records}
SELECT entity, snapshot_ts, page_no, pos, column_name, CAST(length(raw) AS INT) AS char_count,
       if(is_too_long, 'reject', 'cut') AS action
FROM cells WHERE kind = 'text' AND length(raw) > 255

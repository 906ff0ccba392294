WITH ${records}
SELECT entity, snapshot_ts, page_no, pos, path, id FROM cells WHERE is_missing

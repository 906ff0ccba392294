WITH ${records}
SELECT entity, snapshot_ts, page_no, pos, column_name, raw AS raw_value FROM cells WHERE is_bad

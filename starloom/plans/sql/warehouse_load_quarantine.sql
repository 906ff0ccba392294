WITH ${accepted_records}
SELECT entity, snapshot_ts, page_no, pos, fault AS reason FROM faults
UNION ALL
SELECT *, 'orphan' FROM orphans

WITH ${records}
SELECT row_id AS company_id, name, snapshot_ts, page_no, pos
FROM sound WHERE entity = 'companies'

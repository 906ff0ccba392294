WITH ${records}
SELECT row_id AS deal_id, contact_id, company_id, snapshot_ts, page_no, pos
FROM sound WHERE entity = 'deals'

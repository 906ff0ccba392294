SELECT DISTINCT entity, snapshot_ts, page_no, status FROM crm_pages WHERE status IS DISTINCT FROM 200

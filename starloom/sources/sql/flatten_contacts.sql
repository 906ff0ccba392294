WITH ${records}
SELECT row_id AS contact_id, firstname, lastname, email, snapshot_ts, page_no, pos
FROM sound WHERE entity = 'contacts'

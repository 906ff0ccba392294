WITH ${records}
SELECT row_id AS product_id, name, description, price, snapshot_ts, page_no, pos
FROM sound WHERE entity = 'products'

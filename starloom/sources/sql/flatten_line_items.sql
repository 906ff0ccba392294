WITH ${records}
SELECT row_id AS line_item_id, deal_id, product_id, quantity, snapshot_ts, page_no, pos
FROM sound WHERE entity = 'line_items'

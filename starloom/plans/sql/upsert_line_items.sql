WITH ${accepted_records},
${upserted}
SELECT row_id AS line_item_id, deal_id, product_id, quantity
FROM upserted WHERE table_name = 'fact_line_items'

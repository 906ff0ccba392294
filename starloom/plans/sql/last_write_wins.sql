WITH ${latest_items}
SELECT line_item_id, deal_id, product_id, quantity FROM latest_items

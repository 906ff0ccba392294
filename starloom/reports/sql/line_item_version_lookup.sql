WITH ${versioned_items}
SELECT line_item_id, product_id, created_at, surrogate_key, price FROM versioned_items

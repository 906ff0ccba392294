WITH ${current_items}
SELECT * FROM current_items

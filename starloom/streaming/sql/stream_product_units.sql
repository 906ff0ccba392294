WITH ${current_items}
SELECT product_id, count(*) AS line_items, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units
FROM current_items WHERE product_id IS NOT NULL GROUP BY product_id

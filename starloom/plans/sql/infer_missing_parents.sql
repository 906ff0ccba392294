SELECT 'dim_deals' AS parent_table, deal_id AS parent_id,
       min(snapshot_ts) AS first_seen, count(DISTINCT line_item_id) AS line_items
FROM line_item_records ANTI JOIN dim_deals USING (deal_id)
WHERE deal_id IS NOT NULL GROUP BY deal_id
UNION ALL
SELECT 'dim_products', product_id, min(snapshot_ts), count(DISTINCT line_item_id)
FROM line_item_records ANTI JOIN dim_products USING (product_id)
WHERE product_id IS NOT NULL GROUP BY product_id

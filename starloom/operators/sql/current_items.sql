${latest_items},
-- current_items: those records, and the stored facts that have none.
current_items AS (
    SELECT line_item_id, deal_id, product_id, quantity, snapshot_ts AS loaded_from FROM latest_items
    UNION ALL
    SELECT *, NULL FROM fact_line_items ANTI JOIN latest_items USING (line_item_id)
)

WITH ${latest_items},
counts AS (
    SELECT line_item_id, count(DISTINCT (snapshot_ts, seq)) - 1 AS superseded
    FROM line_item_records GROUP BY line_item_id
), compared AS (
    SELECT line_item_id,
           item.deal_id IS DISTINCT FROM fact.deal_id AS deal_changed,
           item.product_id IS DISTINCT FROM fact.product_id AS product_changed,
           item.quantity IS DISTINCT FROM fact.quantity AS quantity_changed
    FROM latest_items item JOIN fact_line_items fact USING (line_item_id)
)
SELECT line_item_id,
       CASE WHEN deal_changed IS NULL THEN 'insert'
            WHEN deal_changed OR product_changed OR quantity_changed THEN 'update'
            ELSE 'unchanged' END AS action,
       deal_changed, product_changed, quantity_changed, superseded
FROM counts LEFT JOIN compared USING (line_item_id)

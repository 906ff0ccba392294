WITH winners AS (
    SELECT line_item_id, deal_id, product_id, quantity FROM line_item_records
    WHERE (deal_id IS NULL OR deal_id IN (SELECT deal_id FROM dim_deals))
      AND (product_id IS NULL OR product_id IN (SELECT product_id FROM dim_products))
    QUALIFY row_number() OVER (PARTITION BY line_item_id ORDER BY snapshot_ts DESC, seq DESC) = 1
)
SELECT * FROM winners
UNION ALL
SELECT * FROM fact_line_items ANTI JOIN winners USING (line_item_id)

SELECT DISTINCT snapshot_ts, seq, line_item_id, product_id, quantity, price,
       CAST(quantity * CAST(round(price::DOUBLE * 100) AS DECIMAL(28, 0)) * 0.01 AS DECIMAL(38, 2))
           AS amount
FROM line_item_records item JOIN product_snapshots listed USING (product_id, snapshot_ts)
WHERE item.landed_at BETWEEN listed.landed_at - INTERVAL 7 DAYS AND listed.landed_at + INTERVAL 7 DAYS

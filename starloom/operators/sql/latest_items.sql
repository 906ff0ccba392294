-- latest_items: each line item's last record.
latest_items AS (
    SELECT * FROM line_item_records
    QUALIFY row_number() OVER (PARTITION BY line_item_id ORDER BY snapshot_ts DESC, seq DESC) = 1
)

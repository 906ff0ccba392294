SELECT window_start, product_id,
       count(DISTINCT line_item_id) AS line_items, count(DISTINCT deal_id) AS deals
FROM (
    SELECT *, created_at::DATE::TIMESTAMP - to_days(unnest(range(7))::INT) AS window_start
    FROM line_item_records WHERE product_id IS NOT NULL AND created_at IS NOT NULL
)
GROUP BY window_start, product_id

WITH ${priced_lines}
SELECT deal_id, company_id, count(line_item_id) AS line_items,
       count(line_item_id) - count(amount) AS unpriced_items, count(DISTINCT product_id) AS products,
       CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units, coalesce(sum(amount), 0) AS deal_value
FROM dim_deals LEFT JOIN priced_lines USING (deal_id)
GROUP BY deal_id, company_id

WITH RECURSIVE ${deal_contents},
total AS (
    SELECT count(DISTINCT deal_id) AS all_deals FROM contents
), occurrences AS (
    SELECT deal_id, [product_id] AS items FROM contents
    UNION ALL
    SELECT deal_id, items || [product_id]
    FROM occurrences JOIN contents USING (deal_id), total
    WHERE product_id > items[-1] AND len(items) < 4
    QUALIFY count(*) OVER (PARTITION BY items, product_id) >= greatest(5, all_deals / 1000)
)
SELECT array_to_string(items, ',') AS bundle, CAST(len(items) AS INT) AS bundle_size,
       count(*) AS deals, count(*) / all_deals AS support
FROM occurrences, total
WHERE len(items) > 1
GROUP BY items, all_deals

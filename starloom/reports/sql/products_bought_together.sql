WITH ${deal_contents},
counted AS (SELECT *, count(*) OVER (PARTITION BY product_id) AS deals FROM contents)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS shared_deals,
       a.deals AS deals_a, b.deals AS deals_b,
       count(*) * (SELECT count(DISTINCT deal_id) FROM contents) / (a.deals * b.deals) AS lift
FROM counted a JOIN counted b ON a.deal_id = b.deal_id AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.deals, b.deals
HAVING count(*) >= 3

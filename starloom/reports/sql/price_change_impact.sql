WITH prices AS (
    SELECT product_id,
           CAST(round(previous_price::DOUBLE * 100) AS DECIMAL(28, 0)) * 0.01 AS old,
           CAST(round(price::DOUBLE * 100) AS DECIMAL(28, 0)) * 0.01 AS new
    FROM dim3_products
)
SELECT product_id, old::DECIMAL(38, 2) AS old_price, new::DECIMAL(38, 2) AS new_price,
       CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units, count(DISTINCT deal_id) AS deals,
       CAST(units * (new - old) AS DECIMAL(38, 2)) AS revenue_change
FROM prices LEFT JOIN fact_line_items USING (product_id)
WHERE old <> new
GROUP BY product_id, old, new

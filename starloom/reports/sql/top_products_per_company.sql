WITH ${priced_lines}
SELECT company_id,
       CAST(row_number() OVER (PARTITION BY company_id ORDER BY sum(amount) DESC, product_id) AS INT)
           AS place,
       product_id, CAST(sum(quantity) AS BIGINT) AS units, sum(amount) AS revenue
FROM priced_lines JOIN dim_deals USING (deal_id)
WHERE amount IS NOT NULL AND company_id IS NOT NULL
GROUP BY company_id, product_id
QUALIFY place <= 3

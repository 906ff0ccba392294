WITH ${priced_lines}
SELECT ['company_contact', 'company', 'contact', 'total'][grouping(company_id, contact_id) + 1]
           AS grain,
       company_id, contact_id, count(*) AS line_items, count(DISTINCT deal_id) AS deals,
       CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units, coalesce(sum(amount), 0) AS revenue
FROM priced_lines LEFT JOIN dim_deals USING (deal_id)
GROUP BY CUBE (company_id, contact_id)
HAVING count(*) > 0

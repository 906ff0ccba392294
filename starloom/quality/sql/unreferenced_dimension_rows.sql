WITH used_deals AS (SELECT * FROM dim_deals SEMI JOIN fact_line_items USING (deal_id))
SELECT 'dim_contacts' AS table_name, contact_id AS row_id,
       (SELECT count(*) FROM dim_deals WHERE dim_deals.contact_id = contact.contact_id) AS deals
FROM dim_contacts contact ANTI JOIN used_deals USING (contact_id)
UNION ALL
SELECT 'dim_companies', company_id,
       (SELECT count(*) FROM dim_deals WHERE dim_deals.company_id = company.company_id)
FROM dim_companies company ANTI JOIN used_deals USING (company_id)
UNION ALL
SELECT 'dim_deals', deal_id, NULL FROM dim_deals ANTI JOIN fact_line_items USING (deal_id)
UNION ALL
SELECT 'dim_products', product_id, NULL FROM dim_products ANTI JOIN fact_line_items USING (product_id)

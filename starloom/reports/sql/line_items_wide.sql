WITH ${priced_lines}
SELECT line_item_id, deal_id, product_id, quantity, contact_id, company_id, firstname, lastname,
       email, dim_companies.name AS company_name, dim_products.name AS product_name, price, amount
FROM priced_lines
LEFT JOIN dim_deals USING (deal_id)
LEFT JOIN dim_contacts USING (contact_id)
LEFT JOIN dim_companies USING (company_id)
LEFT JOIN dim_products USING (product_id)

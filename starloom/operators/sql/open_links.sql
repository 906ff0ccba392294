${records},
-- stored: the five tables in the shape of records. open_links: links to parents that are not there.
stored AS (
    SELECT 'contacts' AS entity, contact_id AS row_id, firstname, lastname, email FROM dim_contacts
    UNION ALL BY NAME
    SELECT 'companies' AS entity, company_id AS row_id, name FROM dim_companies
    UNION ALL BY NAME
    SELECT 'deals' AS entity, deal_id AS row_id, contact_id, company_id FROM dim_deals
    UNION ALL BY NAME
    SELECT 'products' AS entity, product_id AS row_id, name, description, price FROM dim_products
    UNION ALL BY NAME
    SELECT 'line_items' AS entity, line_item_id AS row_id, deal_id, product_id, quantity
    FROM fact_line_items
), open_links AS (
    SELECT * FROM (
        SELECT entity, snapshot_ts, page_no, pos, row_id,
               unnest(['contact_id', 'company_id', 'deal_id', 'product_id']) AS column_name,
               unnest(['contacts', 'companies', 'deals', 'products']) AS parent,
               unnest([contact_id, company_id, deal_id, product_id]) AS parent_id
        FROM sound
    ) link
    WHERE parent_id IS NOT NULL
      AND NOT EXISTS (FROM stored WHERE stored.entity = parent AND stored.row_id = parent_id)
)

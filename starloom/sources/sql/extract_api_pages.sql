WITH endpoints (entity, resource) AS (VALUES
    ('contacts', 'contacts'),
    ('companies', 'companies'),
    ('deals', 'deals?associations=contacts,companies'),
    ('products', 'products?properties=description,name,price'),
    ('line_items', 'line_item?associations=deals,products')
)
SELECT DISTINCT entity, snapshot_ts, page_no, '/crm/v3/objects/' || resource AS path, status, body,
       status IS NOT DISTINCT FROM 200 AS ok
FROM crm_pages JOIN endpoints USING (entity)

WITH ${warehouse_table_by_table},
${upserted},
source_rows AS (
    SELECT *, if(entity = 'line_items', 'fact_', 'dim_') || entity AS table_name FROM sound
    QUALIFY row_number() OVER (
        PARTITION BY entity, row_id ORDER BY snapshot_ts DESC, page_no DESC, pos DESC) = 1
), compared AS (
    SELECT table_name, row_id, s.snapshot_ts, w.row_id IS NOT NULL AS is_stored, concat_ws(',',
        if(s.company_id IS DISTINCT FROM w.company_id, 'company_id', NULL),
        if(s.contact_id IS DISTINCT FROM w.contact_id, 'contact_id', NULL),
        if(s.deal_id IS DISTINCT FROM w.deal_id, 'deal_id', NULL),
        if(s.description IS DISTINCT FROM w.description, 'description', NULL),
        if(s.email IS DISTINCT FROM w.email, 'email', NULL),
        if(s.firstname IS DISTINCT FROM w.firstname, 'firstname', NULL),
        if(s.lastname IS DISTINCT FROM w.lastname, 'lastname', NULL),
        if(s.name IS DISTINCT FROM w.name, 'name', NULL),
        if(s.price IS DISTINCT FROM w.price, 'price', NULL),
        if(s.product_id IS DISTINCT FROM w.product_id, 'product_id', NULL),
        if(s.quantity IS DISTINCT FROM w.quantity, 'quantity', NULL)) AS unequal
    FROM source_rows s LEFT JOIN upserted w USING (table_name, row_id)
)
SELECT table_name, row_id, snapshot_ts, if(is_stored, 'outdated', 'missing') AS problem,
       if(is_stored, unequal, NULL) AS differing_columns
FROM compared WHERE NOT is_stored OR unequal <> ''

-- upserted: the stored rows, overwritten by each key's last accepted record.
upserted AS (
    SELECT if(entity = 'line_items', 'fact_', 'dim_') || entity AS table_name, row_id,
           firstname, lastname, email, name, description, price,
           contact_id, company_id, deal_id, product_id, quantity
    FROM (FROM accepted UNION ALL BY NAME FROM stored)
    QUALIFY 1 = row_number() OVER (
        PARTITION BY entity, row_id ORDER BY snapshot_ts DESC NULLS LAST, page_no DESC, pos DESC)
)

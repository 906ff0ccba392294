${objects},
-- cells: one row per record and warehouse column. records: the typed records with their fault.
layout (entity, column_name, kind, path) AS (VALUES
    ('contacts', 'contact_id', 'id', 'id'),
    ('contacts', 'firstname', 'text', 'properties.firstname'),
    ('contacts', 'lastname', 'text', 'properties.lastname'),
    ('contacts', 'email', 'text', 'properties.email'),
    ('companies', 'company_id', 'id', 'id'),
    ('companies', 'name', 'text', 'properties.name'),
    ('deals', 'deal_id', 'id', 'id'),
    ('deals', 'contact_id', 'id', 'associations.contacts'),
    ('deals', 'company_id', 'id', 'associations.companies'),
    ('products', 'product_id', 'id', 'id'),
    ('products', 'name', 'text', 'properties.name'),
    ('products', 'description', 'text', 'properties.description'),
    ('products', 'price', 'price', 'properties.price'),
    ('line_items', 'line_item_id', 'id', 'id'),
    ('line_items', 'deal_id', 'id', 'associations.deals'),
    ('line_items', 'product_id', 'id', 'properties.hs_product_id'),
    ('line_items', 'quantity', 'quantity', 'properties.quantity')
), converted AS (
    SELECT entity, snapshot_ts, page_no, pos, column_name, kind, path, (object ->> 'id') AS id,
           '$.' || path || if(path LIKE 'associations.%', '.results[0]', '') AS place,
           path <> 'id' AND NOT coalesce(json_exists(object, place), false) AS is_missing,
           (object ->> (place || if(path LIKE 'associations.%', '.id', ''))) AS raw,
           trim(raw, ' ') AS bare,
           CASE WHEN regexp_full_match(bare, '[+-]?[0-9]+') THEN try_cast(bare AS BIGINT) END AS whole,
           CASE WHEN regexp_full_match(bare, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                THEN try_cast(bare AS FLOAT) END AS fraction
    FROM objects JOIN layout USING (entity)
), cells AS (
    SELECT *,
           raw IS NOT NULL AND CASE kind
               WHEN 'id' THEN whole IS NULL
               WHEN 'quantity' THEN try_cast(whole AS INT) IS NULL
               WHEN 'price' THEN fraction IS NULL OR NOT isfinite(fraction)
                    OR (fraction = 0 AND regexp_matches(split_part(lower(bare), 'e', 1), '[1-9]'))
               ELSE false END AS is_bad,
           kind = 'text' AND coalesce(trim(raw[256:], ' ') <> '', false) AS is_too_long
    FROM converted
), records AS (
    SELECT entity, snapshot_ts, page_no, pos,
           max(whole) FILTER (path = 'id') AS row_id,
           max(raw[:255]) FILTER (column_name = 'firstname') AS firstname,
           max(raw[:255]) FILTER (column_name = 'lastname') AS lastname,
           max(raw[:255]) FILTER (column_name = 'email') AS email,
           max(raw[:255]) FILTER (column_name = 'name') AS name,
           max(raw[:255]) FILTER (column_name = 'description') AS description,
           max(fraction) FILTER (column_name = 'price') AS price,
           max(whole) FILTER (path = 'associations.contacts') AS contact_id,
           max(whole) FILTER (path = 'associations.companies') AS company_id,
           max(whole) FILTER (path = 'associations.deals') AS deal_id,
           max(whole) FILTER (path = 'properties.hs_product_id') AS product_id,
           max(try_cast(whole AS INT)) FILTER (column_name = 'quantity') AS quantity,
           CASE WHEN bool_or(is_missing) THEN 'missing_path'
                WHEN bool_or(id IS NULL) THEN 'null_key'
                WHEN bool_or(is_bad) THEN 'bad_value'
                WHEN bool_or(is_too_long) THEN 'too_long' END AS fault
    FROM cells
    GROUP BY entity, snapshot_ts, page_no, pos
), sound AS (
    SELECT * EXCLUDE (fault) FROM records WHERE fault IS NULL
), faults AS (
    SELECT entity, snapshot_ts, page_no, pos, fault FROM records WHERE fault IS NOT NULL
    UNION ALL
    SELECT entity, snapshot_ts, page_no, -1, page_fault FROM decoded_pages
    WHERE page_fault IS NOT NULL AND entity IN (SELECT entity FROM layout)
)

WITH RECURSIVE ${records},
listings AS (
    SELECT row_id AS product_id, snapshot_ts, name, description, price
    FROM sound WHERE entity = 'products'
    QUALIFY row_number() OVER (PARTITION BY row_id, snapshot_ts ORDER BY page_no DESC, pos DESC) = 1
), history AS (FROM dim2_products),
${merged_history}
SELECT * FROM merged_history

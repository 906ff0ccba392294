WITH ${records},
latest AS (
    SELECT *, (object ->> '$.associations.products.results[0].id') AS link
    FROM sound JOIN objects USING (entity, snapshot_ts, page_no, pos)
    WHERE entity = 'line_items'
    QUALIFY 1 = row_number() OVER (
        PARTITION BY row_id ORDER BY snapshot_ts DESC, page_no DESC, pos DESC)
)
SELECT row_id AS line_item_id, snapshot_ts, product_id,
       if(regexp_full_match(link, ' *[+-]?[0-9]+ *'), try_cast(link AS BIGINT), NULL)
           AS linked_product_id
FROM latest WHERE product_id IS DISTINCT FROM linked_product_id

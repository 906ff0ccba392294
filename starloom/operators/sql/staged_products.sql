${records},
-- listings: the products of each extract that has neither a fault nor a repeated id among them.
accepted_extracts AS (
    SELECT snapshot_ts FROM crm_pages WHERE entity = 'products'
    EXCEPT
    SELECT snapshot_ts FROM faults WHERE entity = 'products'
    EXCEPT
    SELECT snapshot_ts FROM sound WHERE entity = 'products'
    GROUP BY snapshot_ts, row_id HAVING count(*) > 1
), listings AS (
    SELECT row_id AS product_id, snapshot_ts, name, description, price
    FROM sound SEMI JOIN accepted_extracts USING (snapshot_ts)
    WHERE entity = 'products'
)

WITH ${records},
latest AS (
    SELECT * FROM sound JOIN objects USING (entity, snapshot_ts, page_no, pos)
    WHERE entity IN ('deals', 'line_items')
    QUALIFY 1 = row_number() OVER (
        PARTITION BY entity, row_id ORDER BY snapshot_ts DESC, page_no DESC, pos DESC)
), lists AS (
    SELECT *, json_extract(object, '$.associations.' || kind) -> '$.results[*]' AS links
    FROM (
        SELECT entity, row_id, object,
               unnest(if(entity = 'deals', ['contacts', 'companies'], ['deals', 'products'])) AS kind
        FROM latest
    )
), mentions AS (
    SELECT entity, row_id, kind, unnest(range(len(links))) AS place, (unnest(links) ->> 'id') AS id
    FROM lists
)
SELECT entity, row_id AS object_id, kind, try_cast(id AS BIGINT) AS linked_id,
       CAST(min(place) AS INT) AS link_pos, count(*) AS mentions
FROM mentions
WHERE regexp_full_match(id, ' *[+-]?[0-9]+ *') AND linked_id IS NOT NULL
GROUP BY ALL

-- decoded_pages: each page once, with its fault. objects: the elements of the good pages' results.
decoded_pages AS (
    SELECT *,
           CASE WHEN status IS DISTINCT FROM 200 THEN 'bad_status'
                WHEN json_type(document, '$.results') IS DISTINCT FROM 'ARRAY' THEN 'bad_body'
           END AS page_fault
    FROM (SELECT DISTINCT *, CASE WHEN json_valid(body) THEN body END AS document FROM crm_pages)
), objects AS (
    SELECT entity, snapshot_ts, page_no,
           CAST(unnest(range(len(results))) AS INT) AS pos, unnest(results) AS object
    FROM (SELECT *, json_extract(document, '$.results[*]') AS results FROM decoded_pages)
    WHERE page_fault IS NULL
)

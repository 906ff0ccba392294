WITH ${objects},
delivered AS (SELECT entity, snapshot_ts, count(*) AS deliveries FROM crm_pages GROUP BY ALL)
SELECT entity, snapshot_ts, deliveries, count(*) AS pages, count(page_fault) AS bad_pages,
       count(*) FILTER (landed_at > snapshot_ts + INTERVAL 1 HOUR) AS late_pages,
       CAST(sum(if(page_fault IS NULL, json_array_length(document, '$.results'), 0)) AS BIGINT)
           AS record_count,
       max(landed_at) AS last_landed
FROM decoded_pages JOIN delivered USING (entity, snapshot_ts)
GROUP BY entity, snapshot_ts, deliveries

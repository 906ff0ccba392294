WITH ${open_links},
parked AS (
    SELECT DISTINCT entity, snapshot_ts, page_no, pos, row_id FROM open_links link
    WHERE entity = 'deals'
      AND NOT EXISTS (FROM sound WHERE sound.entity = link.parent AND sound.row_id = link.parent_id)
), accepted AS (
    SELECT * FROM sound ANTI JOIN parked USING (entity, snapshot_ts, page_no, pos)
),
${upserted}
SELECT row_id AS deal_id, contact_id, company_id, table_name IS NOT NULL AS loaded,
       coalesce(waiting, 0) AS waiting
FROM (FROM upserted WHERE table_name = 'dim_deals')
FULL JOIN (SELECT row_id, count(*) AS waiting FROM parked GROUP BY row_id) USING (row_id)

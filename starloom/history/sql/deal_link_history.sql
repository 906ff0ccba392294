WITH ${records},
listed AS (
    SELECT row_id AS deal_id, contact_id, company_id, snapshot_ts FROM sound WHERE entity = 'deals'
    QUALIFY row_number() OVER (PARTITION BY row_id, snapshot_ts ORDER BY page_no DESC, pos DESC) = 1
), moves AS (
    SELECT * FROM listed
    QUALIFY (contact_id, company_id) IS DISTINCT FROM
        lag((contact_id, company_id)) OVER (PARTITION BY deal_id ORDER BY snapshot_ts)
)
SELECT deal_id, contact_id, company_id, snapshot_ts AS start_date,
       lead(snapshot_ts) OVER (PARTITION BY deal_id ORDER BY snapshot_ts) AS end_date
FROM moves

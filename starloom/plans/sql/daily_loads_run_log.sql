WITH extracts AS (
    SELECT DISTINCT snapshot_ts FROM crm_pages
), warehouse AS (
    WITH ${warehouse_table_by_table},
    stops AS (
        FROM stops_by_faults
        UNION ALL SELECT snapshot_ts, 3 FROM stops_at_deals
        UNION ALL SELECT snapshot_ts, 5 FROM stops_at_items
    )
    SELECT snapshot_ts, if(entity = 'line_items', 'fact_', 'dim_') || entity AS table_name,
           NOT EXISTS (FROM stops s WHERE s.snapshot_ts = e.snapshot_ts AND s.step <= steps.step)
               AS loaded,
           (SELECT count(DISTINCT row_id) FROM (FROM accepted UNION ALL BY NAME FROM stored) r
            WHERE r.entity = steps.entity AND coalesce(r.snapshot_ts <= e.snapshot_ts, true))
               AS rows_after
    FROM extracts e, steps
), products AS (
    WITH RECURSIVE ${staged_products},
    history AS (FROM dim2_products),
    ${merged_history},
    verdicts AS (
        SELECT snapshot_ts,
               snapshot_ts IN (FROM accepted_extracts)
               OR snapshot_ts NOT IN (SELECT snapshot_ts FROM crm_pages WHERE entity = 'products')
                   AS loaded
        FROM extracts
    )
    SELECT snapshot_ts, 'dim2_products', loaded,
           (SELECT count(*) FROM versions WHERE step = 0 OR start_date <= v.snapshot_ts)
    FROM verdicts v
    UNION ALL
    SELECT snapshot_ts, 'dim3_products', loaded,
           (SELECT count(DISTINCT product_id)
            FROM (FROM listings UNION ALL BY NAME FROM dim3_products) r
            WHERE coalesce(r.snapshot_ts <= v.snapshot_ts, true))
    FROM verdicts v
)
SELECT * FROM warehouse UNION ALL SELECT * FROM products

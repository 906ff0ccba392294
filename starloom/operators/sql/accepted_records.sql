${open_links},
-- accepted: the sound records that are no orphans. An orphaned deal is no parent.
orphan_deals AS (
    SELECT DISTINCT entity, snapshot_ts, page_no, pos FROM open_links link
    WHERE entity = 'deals' AND NOT EXISTS (
        FROM sound known
        WHERE known.entity = link.parent AND known.row_id = link.parent_id
          AND known.snapshot_ts <= link.snapshot_ts)
), parents AS (
    SELECT * FROM sound ANTI JOIN orphan_deals USING (entity, snapshot_ts, page_no, pos)
), orphans AS (
    SELECT DISTINCT entity, snapshot_ts, page_no, pos FROM open_links link
    WHERE NOT EXISTS (
        FROM parents known
        WHERE known.entity = link.parent AND known.row_id = link.parent_id
          AND known.snapshot_ts <= link.snapshot_ts)
), accepted AS (
    SELECT * FROM sound ANTI JOIN orphans USING (entity, snapshot_ts, page_no, pos)
)

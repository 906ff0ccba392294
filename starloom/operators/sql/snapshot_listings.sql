-- listings: the product snapshots without copies, with their extract's number.
listings AS (
    SELECT *, dense_rank() OVER (ORDER BY snapshot_ts) AS extract_no
    FROM (SELECT DISTINCT * FROM product_snapshots)
)

SELECT product_id, count(*) AS version_count,
       count(*) FILTER (end_date IS NULL) AS open_count,
       count(next_start) FILTER (end_date < next_start) AS gap_count,
       count(next_start) FILTER (end_date IS NULL OR end_date > next_start) AS overlap_count,
       bool_or(name IS NULL AND description IS NULL AND price IS NULL) AS frozen
FROM (
    SELECT *, lead(start_date) OVER (PARTITION BY product_id ORDER BY start_date) AS next_start
    FROM dim2_products
)
GROUP BY product_id

WITH marked AS (
    SELECT *, CASE WHEN lag(end_date) OVER by_start IS DISTINCT FROM start_date
                     OR lag(price) OVER by_start IS DISTINCT FROM price THEN start_date END AS opens
    FROM dim2_products
    WINDOW by_start AS (PARTITION BY product_id ORDER BY start_date)
), periods AS (
    SELECT *, max(opens) OVER (PARTITION BY product_id ORDER BY start_date) AS period FROM marked
)
SELECT product_id, period AS start_date, last(end_date ORDER BY periods.start_date) AS end_date,
       price, count(*) AS version_count
FROM periods GROUP BY product_id, period, price

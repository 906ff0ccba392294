WITH shares AS (
    SELECT product_id, first_day::DATE AS month_start, price,
           epoch_us(least(coalesce(end_date, 'infinity'), first_day + INTERVAL 1 MONTH))
               - epoch_us(greatest(start_date, first_day)) AS micros
    FROM dim2_products,
         generate_series(TIMESTAMP '2023-01-01', TIMESTAMP '2024-02-01', INTERVAL 1 MONTH)
             months (first_day)
)
SELECT product_id, month_start, sum(micros) / 1e6 AS covered_seconds,
       sum(price::DOUBLE * micros) / sum(micros) AS average_price,
       min(price) AS min_price, max(price) AS max_price
FROM shares WHERE price IS NOT NULL AND micros > 0
GROUP BY product_id, month_start

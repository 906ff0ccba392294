WITH ${versioned_items},
amounts AS (
    SELECT date_trunc('month', created_at)::DATE AS month_start,
           quantity * CAST(round(item.price::DOUBLE * 100) AS DECIMAL(28, 0)) * 0.01 AS historic,
           quantity * CAST(round(today.price::DOUBLE * 100) AS DECIMAL(28, 0)) * 0.01 AS restated,
           historic IS NOT NULL AND restated IS NOT NULL AS is_priced
    FROM versioned_items item LEFT JOIN dim_products today USING (product_id)
    WHERE created_at IS NOT NULL
)
SELECT month_start, count(*) AS line_items, count(*) FILTER (is_priced) AS priced_items,
       sum(if(is_priced, historic, 0)) AS historic_revenue,
       sum(if(is_priced, restated, 0)) AS current_revenue,
       current_revenue - historic_revenue AS difference
FROM amounts GROUP BY month_start

WITH ${priced_lines},
revenues AS (
    SELECT product_id, coalesce(sum(amount), 0) AS revenue
    FROM dim_products LEFT JOIN priced_lines USING (product_id) GROUP BY product_id
)
SELECT product_id, revenue, row_number() OVER ranking AS revenue_rank,
       sum(revenue) OVER ranking AS running_revenue,
       CASE WHEN revenue <= 0 THEN 'C'
            WHEN (running_revenue - revenue) * 100 < 80 * sum(revenue) OVER () THEN 'A'
            WHEN (running_revenue - revenue) * 100 < 95 * sum(revenue) OVER () THEN 'B'
            ELSE 'C' END AS revenue_class
FROM revenues
WINDOW ranking AS (ORDER BY revenue DESC, product_id)

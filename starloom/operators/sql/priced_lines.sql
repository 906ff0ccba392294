-- priced_lines: the facts with their amount. A float times 100 is exact in double precision.
priced_lines AS (
    SELECT fact_line_items.*,
           CAST(quantity * CAST(round(price::DOUBLE * 100) AS DECIMAL(28, 0)) * 0.01 AS DECIMAL(38, 2))
               AS amount
    FROM fact_line_items LEFT JOIN dim_products USING (product_id)
)

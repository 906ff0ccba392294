-- contents: each deal's distinct products.
contents AS (
    SELECT DISTINCT deal_id, product_id FROM fact_line_items
    WHERE deal_id IS NOT NULL AND product_id IS NOT NULL
)

WITH current_rows AS (
    SELECT 1 AS type, product_id, name, description, price FROM dim_products
    UNION ALL
    SELECT 2, product_id, name, description, price FROM dim2_products WHERE end_date IS NULL
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY start_date DESC) = 1
    UNION ALL
    SELECT 3, product_id, name, description, price FROM dim3_products
), products AS (
    SELECT product_id FROM current_rows UNION SELECT product_id FROM dim2_products
)
SELECT product_id,
       count(*) FILTER (type = 1) > 0 AS in_type1,
       count(*) FILTER (type = 2) > 0 AS in_type2,
       count(*) FILTER (type = 3) > 0 AS in_type3,
       count(DISTINCT [name]) FILTER (type > 0) > 1 AS name_differs,
       count(DISTINCT [description]) FILTER (type > 0) > 1 AS description_differs,
       count(DISTINCT [price]) FILTER (type > 0) > 1 AS price_differs
FROM products LEFT JOIN current_rows USING (product_id)
GROUP BY product_id
HAVING count(type) < 3 OR name_differs OR description_differs OR price_differs

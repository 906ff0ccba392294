WITH confirmed AS (
    SELECT surrogate_key, product_id
    FROM dim2_products version JOIN stg_products staged USING (product_id)
    WHERE end_date IS NULL
      AND (version.name, version.description, version.price)
          IS NOT DISTINCT FROM (staged.name, staged.description, staged.price)
)
SELECT * REPLACE (
    CASE WHEN end_date IS NULL AND product_id IN (SELECT product_id FROM stg_products)
              AND surrogate_key NOT IN (SELECT surrogate_key FROM confirmed)
         THEN TIMESTAMP '2024-02-29' ELSE end_date END AS end_date)
FROM dim2_products
UNION ALL
SELECT (SELECT coalesce(max(surrogate_key), 0) FROM dim2_products)
           + row_number() OVER (ORDER BY product_id),
       *, TIMESTAMP '2024-02-29', NULL
FROM stg_products ANTI JOIN confirmed USING (product_id)

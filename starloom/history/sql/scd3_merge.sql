SELECT product_id, stored.name AS previous_name, staged.name,
       stored.description AS previous_description, staged.description,
       stored.price AS previous_price, staged.price
FROM stg_products staged LEFT JOIN dim3_products stored USING (product_id)
UNION ALL
SELECT * FROM dim3_products ANTI JOIN stg_products USING (product_id)

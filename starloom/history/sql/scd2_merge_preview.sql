WITH compared AS (
    SELECT product_id, end_date IS NULL AS is_open,
           coalesce(version.name <> staged.name OR version.description <> staged.description
                    OR version.price <> staged.price, false) AS differs,
           (version.name, version.description, version.price)
               IS NOT DISTINCT FROM (staged.name, staged.description, staged.price) AS equals
    FROM dim2_products version JOIN stg_products staged USING (product_id)
)
SELECT product_id,
       product_id IN (SELECT product_id FROM compared) AS known,
       product_id IN (SELECT product_id FROM compared WHERE is_open AND differs) AS closes,
       product_id NOT IN (SELECT product_id FROM compared WHERE NOT differs) AS inserts,
       product_id IN (SELECT product_id FROM compared WHERE NOT differs)
           AND product_id NOT IN (SELECT product_id FROM compared WHERE is_open AND equals) AS lost
FROM stg_products

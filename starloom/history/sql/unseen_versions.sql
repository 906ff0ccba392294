SELECT * FROM stg_products staged
WHERE NOT EXISTS (
    FROM dim2_products version
    WHERE version.product_id = staged.product_id
      AND (version.name <> staged.name OR version.description <> staged.description
           OR version.price <> staged.price) IS NOT TRUE)

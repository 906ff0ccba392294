SELECT version.* FROM dim2_products version JOIN stg_products staged USING (product_id)
WHERE end_date IS NULL
  AND (version.name <> staged.name OR version.description <> staged.description
       OR version.price <> staged.price)

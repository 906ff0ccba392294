SELECT product_id, NULL::VARCHAR AS previous_name, name,
       NULL::VARCHAR AS previous_description, description, NULL::FLOAT AS previous_price, price
FROM stg_products

WITH ${accepted_records},
${upserted}
SELECT row_id AS product_id, name, description, price
FROM upserted WHERE table_name = 'dim_products'

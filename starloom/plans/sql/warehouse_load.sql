WITH ${warehouse_table_by_table},
${upserted}
SELECT * FROM upserted

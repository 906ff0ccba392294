WITH ${accepted_records},
${upserted}
SELECT row_id AS company_id, name
FROM upserted WHERE table_name = 'dim_companies'

WITH ${accepted_records},
${upserted}
SELECT row_id AS contact_id, firstname, lastname, email
FROM upserted WHERE table_name = 'dim_contacts'

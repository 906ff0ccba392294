WITH ${accepted_records},
${upserted}
SELECT row_id AS deal_id, contact_id, company_id
FROM upserted WHERE table_name = 'dim_deals'

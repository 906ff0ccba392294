WITH RECURSIVE keys AS (
    SELECT contact_id, nullif(lower(trim(COLUMNS(* EXCLUDE (contact_id)), ' ')), '')
    FROM dim_contacts
), employed AS (
    SELECT DISTINCT keys.*, company_id FROM keys JOIN dim_deals USING (contact_id)
), edges AS (
    SELECT one.contact_id AS a, other.contact_id AS b FROM keys one JOIN keys other USING (email)
    UNION
    SELECT one.contact_id, other.contact_id
    FROM employed one JOIN employed other USING (firstname, lastname, company_id)
),
${components}
SELECT contact_id, coalesce(component, contact_id) AS survivor_id,
       count(*) OVER (PARTITION BY survivor_id) AS group_size
FROM dim_contacts LEFT JOIN components ON node = contact_id

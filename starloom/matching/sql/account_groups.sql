WITH RECURSIVE ties AS (
    SELECT DISTINCT company_id, contact_id FROM dim_deals WHERE company_id IS NOT NULL
), edges AS (
    SELECT DISTINCT one.company_id AS a, other.company_id AS b
    FROM ties one JOIN ties other USING (contact_id)
),
${components},
grouped AS (
    SELECT company_id, contact_id, coalesce(component, company_id) AS group_id
    FROM dim_deals LEFT JOIN components ON node = company_id
    WHERE company_id IS NOT NULL
), totals AS (
    SELECT group_id, count(DISTINCT company_id) AS companies, count(DISTINCT contact_id) AS contacts,
           count(*) AS deals
    FROM grouped GROUP BY group_id
)
SELECT DISTINCT company_id, totals.* FROM grouped JOIN totals USING (group_id)

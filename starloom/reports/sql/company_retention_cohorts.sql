WITH ${latest_items},
activity AS (
    SELECT DISTINCT company_id, date_trunc('month', created_at)::DATE AS month
    FROM latest_items JOIN dim_deals USING (deal_id)
    WHERE created_at IS NOT NULL AND company_id IS NOT NULL
), members AS (
    SELECT company_id, min(month) AS cohort_month FROM activity GROUP BY company_id
), calendar AS (
    SELECT *, unnest(generate_series(cohort_month, last_month, INTERVAL 1 MONTH))::DATE AS month
    FROM members, (SELECT max(month) AS last_month FROM activity)
)
SELECT cohort_month, datediff('month', cohort_month, month)::INT AS months_since,
       count(*) AS cohort_size, count(activity.company_id) AS active_companies,
       count(activity.company_id) / count(*) AS retention
FROM calendar LEFT JOIN activity USING (company_id, month)
GROUP BY cohort_month, month

WITH names AS (
    SELECT company_id, regexp_replace(trim(lower(name), ' '), ' +', ' ', 'g') AS name
    FROM dim_companies
), triples AS (
    SELECT *, count(*) OVER (PARTITION BY company_id) AS size
    FROM (
        SELECT DISTINCT company_id, substr(name, unnest(range(1, length(name) - 1)), 3) AS triple
        FROM names
    )
)
SELECT a.company_id AS company_a, b.company_id AS company_b,
       count(*) / (a.size + b.size - count(*)) AS similarity
FROM triples a JOIN triples b ON a.triple = b.triple AND a.company_id < b.company_id
GROUP BY a.company_id, b.company_id, a.size, b.size
HAVING 10 * count(*) >= 7 * (a.size + b.size - count(*))

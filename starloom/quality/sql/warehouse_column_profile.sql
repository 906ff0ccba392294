WITH cells AS (
    SELECT 'dim_contacts' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM dim_contacts)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'dim_companies' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM dim_companies)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'dim_deals' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM dim_deals)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'dim_products' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM dim_products)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'fact_line_items' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM fact_line_items)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
), counted AS (
    SELECT table_name, column_name, cell, count(*) AS copies FROM cells GROUP BY ALL
    UNION ALL
    SELECT table_name, column_name, NULL, 0 FROM information_schema.columns
    WHERE table_name IN ('dim_contacts', 'dim_companies', 'dim_deals', 'dim_products', 'fact_line_items')
)
SELECT table_name, column_name,
       CAST(sum(copies) AS BIGINT) AS row_count,
       CAST(sum(if(cell IS NULL, copies, 0)) AS BIGINT) AS null_count,
       count(cell) AS distinct_count,
       max(if(cell IS NULL, 0, copies)) AS top_count,
       CAST(max(length(cell)) FILTER (
           column_name IN ('firstname', 'lastname', 'email', 'name', 'description')) AS INT)
           AS max_length
FROM counted
GROUP BY table_name, column_name

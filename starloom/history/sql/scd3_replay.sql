WITH states AS (SELECT DISTINCT *, 2 AS stage FROM product_snapshots)
${last_two_states}

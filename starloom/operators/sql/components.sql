-- components: the smallest node that each node of `edges` (a, b) can reach.
reached (node, component) USING KEY (node) AS (
    SELECT DISTINCT a, a FROM edges
    UNION ALL
    SELECT edges.b, min(reached.component)
    FROM reached
    JOIN edges ON edges.a = reached.node
    JOIN recurring.reached known ON known.node = edges.b
    WHERE reached.component < known.component
    GROUP BY edges.b
), components AS (FROM reached)

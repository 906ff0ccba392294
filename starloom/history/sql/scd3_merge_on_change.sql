WITH ${snapshot_listings},
${loaded_states},
states AS (
    SELECT * FROM loaded_states
    QUALIFY stage < 2 OR (name, description, price) IS DISTINCT FROM
        lag((name, description, price)) OVER (PARTITION BY product_id ORDER BY stage, snapshot_ts)
)
${last_two_states}

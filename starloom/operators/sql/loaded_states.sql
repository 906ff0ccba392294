-- loaded_states: each product's stored previous values, its stored current ones, then its listings.
loaded_states AS (
    SELECT product_id, 2 AS stage, snapshot_ts, name, description, price FROM listings
    UNION ALL
    SELECT product_id, 1, NULL, name, description, price FROM dim3_products
    UNION ALL
    SELECT product_id, 0, NULL, previous_name, previous_description, previous_price
    FROM dim3_products
)

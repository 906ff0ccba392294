-- Each product's last row of `states`, beside the one before it.
SELECT product_id,
       lag(name) OVER loads AS previous_name, name,
       lag(description) OVER loads AS previous_description, description,
       lag(price) OVER loads AS previous_price, price
FROM states
WINDOW loads AS (PARTITION BY product_id ORDER BY stage, snapshot_ts)
QUALIFY lead(stage) OVER loads IS NULL

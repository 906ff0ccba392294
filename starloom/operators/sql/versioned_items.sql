${latest_items},
-- versioned_items: those records with the product version that covers their creation.
versioned_items AS (
    SELECT item.*, surrogate_key, price
    FROM latest_items item LEFT JOIN dim2_products version
      ON version.product_id = item.product_id
     AND start_date <= created_at AND coalesce(end_date > created_at, true)
    QUALIFY row_number() OVER (PARTITION BY line_item_id ORDER BY start_date DESC) = 1
)

-- merged_history: the versions in `history` after the `listings` are merged one by one.
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY snapshot_ts) AS step FROM listings
), stored_values AS (
    SELECT product_id, list({'name': name, 'description': description, 'price': price}) AS seen
    FROM history GROUP BY product_id
), merges AS (
    SELECT product_id, 0::BIGINT AS step, false AS inserts, coalesce(seen, []) AS seen
    FROM numbered LEFT JOIN stored_values USING (product_id) WHERE step = 1
    UNION ALL
    SELECT product_id, step, inserts,
           if(inserts, seen || [{'name': name, 'description': description, 'price': price}], seen)
    FROM (
        SELECT listed.*, seen,
               len(seen) = len(list_filter(seen, lambda v: v.name <> listed.name
                   OR v.description <> listed.description OR v.price <> listed.price)) AS inserts
        FROM merges JOIN numbered listed
          ON listed.product_id = merges.product_id AND listed.step = merges.step + 1
    )
), versions AS (
    SELECT *, 0 AS step FROM history
    UNION ALL
    SELECT (SELECT coalesce(max(surrogate_key), 0) FROM history)
               + row_number() OVER (ORDER BY snapshot_ts, product_id),
           product_id, name, description, price, snapshot_ts, NULL, step
    FROM numbered JOIN merges USING (product_id, step) WHERE inserts
), merged_history AS (
    SELECT surrogate_key, product_id, name, description, price, start_date,
           coalesce(end_date, (
               SELECT min(snapshot_ts) FROM numbered listed
               WHERE listed.product_id = v.product_id AND listed.step > v.step
                 AND (v.name <> listed.name OR v.description <> listed.description
                      OR v.price <> listed.price))) AS end_date
    FROM versions v
)

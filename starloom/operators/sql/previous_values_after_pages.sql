WITH ${staged_products},
${loaded_states},
states AS (FROM loaded_states)
${last_two_states}

SELECT * FROM dim2_products WHERE end_date IS NULL

SELECT * FROM distinct_items

SELECT * FROM chosen_items

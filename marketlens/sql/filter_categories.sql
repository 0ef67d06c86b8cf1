SELECT product_id, product_category_name_english AS category FROM chosen_products

SELECT product_category_name_english AS category, count(*) AS products,
       100.0 * count(*) / (SELECT count(*) FROM chosen_products) AS pct
FROM chosen_products GROUP BY 1
ORDER BY list_position(['health_beauty', 'perfumery', 'fashion_cosmetics',
                        'fashion_bags_accessories', 'diapers_and_hygiene'], category)

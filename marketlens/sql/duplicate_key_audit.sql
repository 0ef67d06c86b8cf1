SELECT 'shop_orders' AS "table", (SELECT count(*) FROM shop_orders) AS "rows",
       (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_orders)) AS distinct_rows,
       (SELECT count(*) FROM shop_orders) - (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_orders)) AS repeated_rows,
       (SELECT count(*) FROM (SELECT DISTINCT order_id FROM shop_orders)) AS distinct_keys,
       (SELECT count(*) FROM (SELECT order_id FROM (SELECT DISTINCT * FROM shop_orders) GROUP BY order_id HAVING count(*) > 1)) AS conflicting_keys
UNION ALL
SELECT 'order_items', (SELECT count(*) FROM order_items),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM order_items)),
       (SELECT count(*) FROM order_items) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_items)),
       (SELECT count(*) FROM (SELECT DISTINCT order_id, order_item_id FROM order_items)),
       (SELECT count(*) FROM (SELECT order_id, order_item_id FROM (SELECT DISTINCT * FROM order_items) GROUP BY 1, 2 HAVING count(*) > 1))
UNION ALL
SELECT 'order_payments', (SELECT count(*) FROM order_payments),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM order_payments)),
       (SELECT count(*) FROM order_payments) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_payments)),
       (SELECT count(*) FROM (SELECT DISTINCT order_id, payment_sequential FROM order_payments)),
       (SELECT count(*) FROM (SELECT order_id, payment_sequential FROM (SELECT DISTINCT * FROM order_payments) GROUP BY 1, 2 HAVING count(*) > 1))
UNION ALL
SELECT 'order_reviews', (SELECT count(*) FROM order_reviews),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM order_reviews)),
       (SELECT count(*) FROM order_reviews) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_reviews)),
       (SELECT count(*) FROM (SELECT DISTINCT review_id FROM order_reviews)),
       (SELECT count(*) FROM (SELECT review_id FROM (SELECT DISTINCT * FROM order_reviews) GROUP BY 1 HAVING count(*) > 1))
UNION ALL
SELECT 'buyers', (SELECT count(*) FROM buyers),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM buyers)),
       (SELECT count(*) FROM buyers) - (SELECT count(*) FROM (SELECT DISTINCT * FROM buyers)),
       (SELECT count(*) FROM (SELECT DISTINCT customer_id FROM buyers)),
       (SELECT count(*) FROM (SELECT customer_id FROM (SELECT DISTINCT * FROM buyers) GROUP BY 1 HAVING count(*) > 1))
UNION ALL
SELECT 'products', (SELECT count(*) FROM products),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM products)),
       (SELECT count(*) FROM products) - (SELECT count(*) FROM (SELECT DISTINCT * FROM products)),
       (SELECT count(*) FROM (SELECT DISTINCT product_id FROM products)),
       (SELECT count(*) FROM (SELECT product_id FROM (SELECT DISTINCT * FROM products) GROUP BY 1 HAVING count(*) > 1))
UNION ALL
SELECT 'category_translation', (SELECT count(*) FROM category_translation),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM category_translation)),
       (SELECT count(*) FROM category_translation) - (SELECT count(*) FROM (SELECT DISTINCT * FROM category_translation)),
       (SELECT count(*) FROM (SELECT DISTINCT product_category_name FROM category_translation)),
       (SELECT count(*) FROM (SELECT product_category_name FROM (SELECT DISTINCT * FROM category_translation) GROUP BY 1 HAVING count(*) > 1))

SELECT 'items_unknown_order' AS "check", count(*) AS "rows" FROM order_items i
  WHERE i.order_id IS NOT NULL AND i.order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL)
UNION ALL SELECT 'items_unknown_product', count(*) FROM order_items i
  WHERE i.product_id IS NOT NULL AND i.product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL)
UNION ALL SELECT 'payments_unknown_order', count(*) FROM order_payments p
  WHERE p.order_id IS NOT NULL AND p.order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL)
UNION ALL SELECT 'reviews_unknown_order', count(*) FROM order_reviews r
  WHERE r.order_id IS NOT NULL AND r.order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL)
UNION ALL SELECT 'orders_null_customer', count(*) FROM shop_orders WHERE customer_id IS NULL
UNION ALL SELECT 'orders_unknown_customer', count(*) FROM shop_orders o
  WHERE o.customer_id IS NOT NULL AND o.customer_id NOT IN (SELECT customer_id FROM buyers WHERE customer_id IS NOT NULL)
UNION ALL SELECT 'products_untranslated', count(*) FROM products p
  WHERE p.product_category_name IS NOT NULL AND p.product_category_name NOT IN
        (SELECT product_category_name FROM category_translation WHERE product_category_name IS NOT NULL)
UNION ALL SELECT 'orders_without_items', count(DISTINCT order_id) FROM shop_orders o
  WHERE o.order_id IS NOT NULL AND o.order_id NOT IN (SELECT order_id FROM order_items WHERE order_id IS NOT NULL)
UNION ALL SELECT 'orders_without_payments', count(DISTINCT order_id) FROM shop_orders o
  WHERE o.order_id IS NOT NULL AND o.order_id NOT IN (SELECT order_id FROM order_payments WHERE order_id IS NOT NULL)
UNION ALL SELECT 'orders_without_reviews', count(DISTINCT order_id) FROM shop_orders o
  WHERE o.order_id IS NOT NULL AND o.order_id NOT IN (SELECT order_id FROM order_reviews WHERE order_id IS NOT NULL)

SELECT "check", "value" FROM (
  SELECT 1 AS pos, 'missing_price' AS "check", CAST(count(*) FILTER (WHERE price IS NULL) AS VARCHAR) AS "value" FROM fact
  UNION ALL SELECT 2, 'missing_revenue', CAST(count(*) FILTER (WHERE revenue IS NULL) AS VARCHAR) FROM fact
  UNION ALL SELECT 3, 'missing_review_score', CAST(count(*) FILTER (WHERE review_score IS NULL) AS VARCHAR) FROM fact
  UNION ALL SELECT 4, 'missing_delivery_days', CAST(count(*) FILTER (WHERE delivery_days IS NULL) AS VARCHAR) FROM fact
  UNION ALL SELECT 5, 'missing_pct_price', format('{:.2f}', 100.0 * count(*) FILTER (WHERE price IS NULL) / count(*)) FROM fact
  UNION ALL SELECT 6, 'missing_pct_revenue', format('{:.2f}', 100.0 * count(*) FILTER (WHERE revenue IS NULL) / count(*)) FROM fact
  UNION ALL SELECT 7, 'missing_pct_review_score', format('{:.2f}', 100.0 * count(*) FILTER (WHERE review_score IS NULL) / count(*)) FROM fact
  UNION ALL SELECT 8, 'missing_pct_delivery_days', format('{:.2f}', 100.0 * count(*) FILTER (WHERE delivery_days IS NULL) / count(*)) FROM fact
  UNION ALL SELECT 9, 'min_price', format('{:.2f}', min(CAST(price AS DOUBLE))) FROM fact
  UNION ALL SELECT 10, 'max_price', format('{:.2f}', max(CAST(price AS DOUBLE))) FROM fact
  UNION ALL SELECT 11, 'min_review_score', format('{:.2f}', min(review_score)) FROM fact
  UNION ALL SELECT 12, 'max_review_score', format('{:.2f}', max(review_score)) FROM fact
  UNION ALL SELECT 13, 'first_purchase_date', strftime(min(order_purchase_timestamp), '%Y-%m-%d') FROM fact
  UNION ALL SELECT 14, 'last_purchase_date', strftime(max(order_purchase_timestamp), '%Y-%m-%d') FROM fact
  UNION ALL SELECT 15, 'distinct_customers', CAST(count(DISTINCT customer_id) AS VARCHAR) FROM fact
  UNION ALL SELECT 16, 'distinct_products', CAST(count(DISTINCT product_id) AS VARCHAR) FROM fact
  UNION ALL SELECT 17, 'distinct_orders', CAST(count(DISTINCT order_id) AS VARCHAR) FROM fact
) ORDER BY pos

WITH sales AS (
  SELECT *, CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS month FROM fact
)
SELECT CASE grouping(product_category_name_english, customer_state, month)
         WHEN 0 THEN 'category+state+month' WHEN 1 THEN 'category+state' WHEN 2 THEN 'category+month'
         WHEN 3 THEN 'category' WHEN 4 THEN 'state+month' WHEN 5 THEN 'state' WHEN 6 THEN 'month' ELSE 'total' END AS level,
  product_category_name_english AS category, customer_state AS state, month,
  count(DISTINCT order_id) AS orders, count(DISTINCT customer_id) AS customers,
  coalesce(sum(revenue), 0) AS revenue, CAST(coalesce(sum(revenue), 0) AS DOUBLE) / count(DISTINCT order_id) AS avg_order_value
FROM sales GROUP BY CUBE (product_category_name_english, customer_state, month)

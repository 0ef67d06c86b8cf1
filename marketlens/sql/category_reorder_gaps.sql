WITH orders_of AS (
  SELECT DISTINCT product_category_name_english AS category, customer_id, order_id,
         CAST(order_purchase_timestamp AS DATE) AS day
  FROM fact),
steps AS (
  SELECT category, customer_id, day - lag(day) OVER (PARTITION BY category, customer_id ORDER BY day, order_id) AS gap
  FROM orders_of)
SELECT category, count(DISTINCT customer_id) AS customers,
       count(DISTINCT customer_id) FILTER (gap IS NOT NULL) AS repeat_customers, count(gap) AS gaps,
       CAST(median(gap) AS DOUBLE) AS median_days
FROM steps GROUP BY 1

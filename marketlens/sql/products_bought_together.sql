WITH bought AS (SELECT DISTINCT order_id, product_id FROM order_items),
sold AS (SELECT product_id, count(*) AS n FROM bought GROUP BY 1),
pairs AS (
  SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders
  FROM bought a JOIN bought b ON a.order_id = b.order_id AND a.product_id < b.product_id GROUP BY 1, 2)
SELECT product_a, product_b, orders,
       CAST(orders * (SELECT count(DISTINCT order_id) FROM order_items) AS DOUBLE) / CAST(a.n * b.n AS DOUBLE) AS lift
FROM pairs JOIN sold a ON a.product_id = product_a JOIN sold b ON b.product_id = product_b

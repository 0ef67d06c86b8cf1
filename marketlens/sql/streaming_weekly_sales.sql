WITH items AS (
  SELECT DISTINCT ON (order_id, order_item_id) * FROM item_arrivals ORDER BY order_id, order_item_id, arrived_at
),
days AS (
  SELECT CAST(unnest(generate_series(min(CAST(purchased_at AS DATE)), max(CAST(purchased_at AS DATE)) + 6, INTERVAL 1 DAY)) AS DATE) AS day
  FROM items
)
SELECT d.day, count(*) FILTER (arrived_at < d.day + 3) AS items,
  coalesce(sum(price + freight_value) FILTER (arrived_at < d.day + 3), 0) AS revenue,
  count(*) FILTER (arrived_at >= d.day + 3) AS late_items,
  coalesce(sum(price + freight_value) FILTER (arrived_at >= d.day + 3), 0) AS late_revenue
FROM days d JOIN items i ON CAST(i.purchased_at AS DATE) BETWEEN d.day - 6 AND d.day
WHERE d.day + 3 <= (SELECT max(arrived_at) FROM item_arrivals)
GROUP BY d.day

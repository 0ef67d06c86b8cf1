WITH purchases AS (
  SELECT DISTINCT ON (order_id) order_id, arrived_at, happened_at + INTERVAL 21 DAY AS due_at FROM order_updates
  WHERE status = 'placed' AND happened_at IS NOT NULL ORDER BY order_id, arrived_at, happened_at
),
alerts AS (SELECT order_id, due_at, greatest(due_at, arrived_at) AS alert_at FROM purchases)
SELECT * FROM alerts a
WHERE alert_at <= (SELECT max(arrived_at) FROM order_updates)
  AND NOT EXISTS (SELECT 1 FROM order_updates u WHERE u.order_id = a.order_id
                  AND u.status IN ('delivered', 'canceled') AND u.arrived_at <= a.alert_at)

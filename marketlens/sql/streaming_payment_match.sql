WITH items AS (SELECT order_id, order_item_id, min(arrived_at) AS item_at FROM item_arrivals GROUP BY ALL),
payments AS (SELECT order_id, min(arrived_at) AS paid_at FROM order_updates WHERE status = 'paid' GROUP BY ALL),
clock AS (
  SELECT least((SELECT max(arrived_at) FROM item_arrivals), (SELECT max(arrived_at) FROM order_updates)) AS now
),
matched AS (
  SELECT i.order_id, i.order_item_id, 'matched' AS state, i.item_at, p.paid_at FROM items i JOIN payments p
  ON p.order_id = i.order_id AND i.item_at <= p.paid_at + INTERVAL 5 DAY AND p.paid_at <= i.item_at + INTERVAL 5 DAY
)
SELECT * FROM matched
UNION ALL
SELECT order_id, order_item_id, 'unpaid', item_at, NULL FROM items i, clock
WHERE item_at + INTERVAL 5 DAY < now
  AND NOT EXISTS (SELECT 1 FROM matched m WHERE m.order_id = i.order_id AND m.order_item_id = i.order_item_id)
UNION ALL
SELECT order_id, NULL, 'no_item', NULL, paid_at FROM payments p, clock
WHERE paid_at + INTERVAL 5 DAY < now AND NOT EXISTS (SELECT 1 FROM matched m WHERE m.order_id = p.order_id)

WITH sold AS (
  SELECT DISTINCT i.seller_id, i.order_id, o.purchase_ts, o.delivered_ts
  FROM order_items i JOIN parsed_orders o USING (order_id) WHERE o.delivered_ts > o.purchase_ts
)
SELECT a.seller_id, a.order_id, count(b.order_id) AS open_orders,
  CAST(floor((epoch_us(any_value(a.delivered_ts)) - epoch_us(any_value(a.purchase_ts))) / 86400000000) AS INTEGER) AS delivery_days
FROM sold a LEFT JOIN sold b ON b.seller_id = a.seller_id AND b.order_id <> a.order_id
  AND b.purchase_ts <= a.purchase_ts AND a.purchase_ts < b.delivered_ts
GROUP BY a.seller_id, a.order_id

WITH sold AS (SELECT DISTINCT seller_id, order_id FROM order_items),
scored AS (
  SELECT s.seller_id, r.review_score, CAST(r.review_creation_date AS TIMESTAMP) AS at
  FROM (SELECT DISTINCT * FROM order_reviews WHERE review_score IS NOT NULL) r JOIN sold s USING (order_id)
)
SELECT s.seller_id, s.order_id, count(c.at) AS reviews, avg(c.review_score) AS rating, max(c.at) AS last_review_at
FROM sold s
JOIN (SELECT DISTINCT order_id, purchase_ts FROM parsed_orders WHERE purchase_ts IS NOT NULL) o USING (order_id)
LEFT JOIN scored c ON c.seller_id = s.seller_id AND c.at <= o.purchase_ts
GROUP BY s.seller_id, s.order_id

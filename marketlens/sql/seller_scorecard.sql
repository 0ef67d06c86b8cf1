WITH r AS (SELECT seller_id, count(*) AS "rows", count(DISTINCT order_id) AS orders,
                  coalesce(sum(revenue), 0) AS revenue, avg(review_score) AS avg_rating
           FROM fact GROUP BY 1),
     d AS (SELECT seller_id, avg(delivery_days) AS avg_delivery_days,
                  CASE WHEN count(delivery_days) > 0
                       THEN CAST(count(*) FILTER (WHERE delivery_days > 21) AS DOUBLE) / count(delivery_days) END AS slow_share
           FROM (SELECT DISTINCT seller_id, order_id, delivery_days FROM fact) GROUP BY 1)
SELECT r.seller_id, r."rows", r.orders, r.revenue, r.avg_rating, d.avg_delivery_days, d.slow_share
FROM r LEFT JOIN d ON r.seller_id = d.seller_id

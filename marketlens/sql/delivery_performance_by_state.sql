SELECT customer_state, count(delivery_days) AS orders, avg(delivery_days) AS avg_delivery_days,
       CASE WHEN count(delivery_days) > 0
            THEN CAST(count(*) FILTER (WHERE delivery_days > 21) AS DOUBLE) / count(delivery_days) END AS slow_share,
       count(*) FILTER (WHERE delivery_days IS NULL) AS unknown_orders
FROM (SELECT DISTINCT order_id, customer_state, delivery_days FROM fact) GROUP BY 1

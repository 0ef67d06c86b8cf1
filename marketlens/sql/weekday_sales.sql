SELECT order_dayofweek, is_weekend, count(*) AS "rows", count(DISTINCT order_id) AS orders,
       coalesce(sum(revenue), 0) AS revenue, CAST(sum(revenue) AS DOUBLE) / count(revenue) AS avg_revenue
FROM fact GROUP BY 1, 2

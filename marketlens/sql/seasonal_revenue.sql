SELECT season, vn_season, count(*) AS "rows", count(DISTINCT order_id) AS orders,
       coalesce(sum(revenue), 0) AS revenue
FROM fact GROUP BY 1, 2

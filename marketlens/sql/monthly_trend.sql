SELECT order_year AS year, order_month AS month, count(DISTINCT order_id) AS orders,
       coalesce(sum(revenue), 0) AS revenue, avg(review_score) AS avg_rating
FROM fact GROUP BY 1, 2 ORDER BY 1, 2

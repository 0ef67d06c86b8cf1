SELECT customer_state, count(*) AS "rows", count(DISTINCT order_id) AS orders,
       count(DISTINCT customer_id) AS customers, coalesce(sum(revenue), 0) AS revenue,
       avg(review_score) AS avg_rating
FROM fact GROUP BY 1

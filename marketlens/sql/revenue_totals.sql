SELECT coalesce(sum(revenue), 0) AS total_revenue, CAST(sum(revenue) AS DOUBLE) / count(revenue) AS avg_revenue,
       avg(review_score) AS avg_review_score
FROM fact

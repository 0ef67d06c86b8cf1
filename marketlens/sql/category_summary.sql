SELECT product_category_name_english AS category, count(order_id) AS order_count,
       coalesce(sum(revenue), 0) AS total_revenue, avg(review_score) AS avg_rating
FROM fact WHERE product_category_name_english IS NOT NULL
GROUP BY 1 ORDER BY total_revenue DESC, category ASC

SELECT product_category_name_english AS category, order_year AS year, order_month AS month,
       count(*) AS "rows", count(DISTINCT order_id) AS orders, coalesce(sum(revenue), 0) AS revenue
FROM fact WHERE product_category_name_english IS NOT NULL GROUP BY 1, 2, 3

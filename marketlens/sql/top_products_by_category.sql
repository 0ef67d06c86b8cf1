SELECT category, CAST("rank" AS INTEGER) AS "rank", product_id, revenue, "rows" FROM (
  SELECT category, product_id, revenue, "rows",
         row_number() OVER (PARTITION BY category ORDER BY revenue DESC, product_id ASC) AS "rank"
  FROM (SELECT product_category_name_english AS category, product_id,
               coalesce(sum(revenue), 0) AS revenue, count(*) AS "rows"
        FROM fact WHERE product_category_name_english IS NOT NULL GROUP BY 1, 2))
WHERE "rank" <= 10

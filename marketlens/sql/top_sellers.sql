SELECT CAST("rank" AS INTEGER) AS "rank", seller_id, revenue, "rows", orders FROM (
  SELECT seller_id, revenue, "rows", orders,
         row_number() OVER (ORDER BY revenue DESC, seller_id ASC) AS "rank"
  FROM (SELECT seller_id, coalesce(sum(revenue), 0) AS revenue, count(*) AS "rows",
               count(DISTINCT order_id) AS orders FROM fact GROUP BY 1))
WHERE "rank" <= 20

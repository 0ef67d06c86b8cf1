SELECT order_id, count(*) AS "rows", count(DISTINCT order_item_id) AS items,
       coalesce(sum(revenue), 0) AS revenue
FROM fact GROUP BY 1

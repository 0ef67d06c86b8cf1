SELECT category, price_segment, "rows", revenue,
       CASE WHEN sum(revenue) OVER (PARTITION BY category) <> 0
            THEN CAST(revenue AS DOUBLE) / CAST(sum(revenue) OVER (PARTITION BY category) AS DOUBLE) END AS revenue_share
FROM (SELECT product_category_name_english AS category, price_segment, count(*) AS "rows",
             coalesce(sum(revenue), 0) AS revenue
      FROM fact GROUP BY 1, 2)

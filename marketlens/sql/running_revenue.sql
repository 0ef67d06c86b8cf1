WITH mt AS (SELECT order_year AS year, order_month AS month, coalesce(sum(revenue), 0) AS revenue
            FROM fact GROUP BY 1, 2)
SELECT year, month, revenue,
       sum(revenue) OVER (ORDER BY year, month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_revenue
FROM mt ORDER BY 1, 2

WITH mt AS (SELECT order_year AS year, order_month AS month, coalesce(sum(revenue), 0) AS revenue
            FROM fact GROUP BY 1, 2)
SELECT a.year, a.month, a.revenue, b.revenue AS prev_revenue,
       CASE WHEN b.revenue <> 0 THEN 100.0 * CAST(a.revenue - b.revenue AS DOUBLE) / CAST(b.revenue AS DOUBLE) END AS growth_pct
FROM mt a LEFT JOIN mt b ON a.year * 12 + a.month = b.year * 12 + b.month + 1
ORDER BY 1, 2

SELECT f.n AS final_rows, c.n AS chosen_rows,
       CASE WHEN c.n > 0 THEN 100.0 * f.n / c.n END AS retention_pct
FROM (SELECT count(*) AS n FROM fact) f, (SELECT count(*) AS n FROM chosen_items) c

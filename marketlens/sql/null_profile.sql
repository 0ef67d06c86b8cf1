SELECT "column", missing, CASE WHEN n > 0 THEN 100.0 * missing / n END AS pct FROM (
  SELECT 1 AS pos, 'price' AS "column", count(*) FILTER (WHERE price IS NULL) AS missing, count(*) AS n FROM fact
  UNION ALL SELECT 2, 'revenue', count(*) FILTER (WHERE revenue IS NULL), count(*) FROM fact
  UNION ALL SELECT 3, 'review_score', count(*) FILTER (WHERE review_score IS NULL), count(*) FROM fact
  UNION ALL SELECT 4, 'delivery_days', count(*) FILTER (WHERE delivery_days IS NULL), count(*) FROM fact
) ORDER BY pos

SELECT 'price' AS "column", min(CAST(price AS DOUBLE)) AS "min", max(CAST(price AS DOUBLE)) AS "max" FROM fact
UNION ALL
SELECT 'review_score', min(review_score), max(review_score) FROM fact

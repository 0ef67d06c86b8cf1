SELECT * FROM (
  SELECT 1 AS step_no, 'joined' AS step, (SELECT count(*) FROM joined) AS "rows", CAST(NULL AS DOUBLE) AS "value"
  UNION ALL SELECT 2, 'not_delivered', (SELECT count(*) FROM parsed) - (SELECT count(*) FROM delivered), NULL
  UNION ALL SELECT 3, 'missing_critical', (SELECT count(*) FROM delivered) - (SELECT count(*) FROM complete), NULL
  UNION ALL SELECT 4, 'duplicates', (SELECT count(*) FROM complete) - (SELECT count(*) FROM deduped), NULL
  UNION ALL SELECT 5, 'price_outliers', (SELECT count(*) FROM deduped) - (SELECT count(*) FROM trimmed), NULL
  UNION ALL SELECT 6, 'price_lower_bound', NULL, (SELECT p01 FROM bounds)
  UNION ALL SELECT 7, 'price_upper_bound', NULL, (SELECT p99 FROM bounds)
  UNION ALL SELECT 8, 'review_median', NULL, (SELECT median FROM review_med)
  UNION ALL SELECT 9, 'review_score_filled',
    (SELECT count(*) FROM trimmed WHERE review_score IS NULL), NULL
  UNION ALL SELECT 10, 'payment_value_filled',
    (SELECT count(*) FROM trimmed WHERE payment_value IS NULL), NULL
) WHERE step_no < 9 OR "rows" > 0 ORDER BY step_no

SELECT review_id, order_id, CAST(review_score AS DOUBLE) AS review_score,
  CASE WHEN review_score IS NULL THEN 'No Review' WHEN review_score >= 4.5 THEN 'Excellent'
       WHEN review_score >= 4 THEN 'Good' WHEN review_score >= 3 THEN 'Average' ELSE 'Poor' END AS satisfaction
FROM order_reviews

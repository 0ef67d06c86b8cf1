SELECT CAST(try_strptime(review_creation_date, '%Y-%m-%d %H:%M:%S') AS DATE) AS day, count(*) AS reviews,
       avg(review_score) AS avg_score,
       CASE WHEN count(review_score) > 0
            THEN CAST(count(*) FILTER (WHERE review_score <= 2) AS DOUBLE) / count(review_score) END AS low_share
FROM (SELECT DISTINCT * FROM order_reviews)
WHERE regexp_full_match(review_creation_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
  AND try_strptime(review_creation_date, '%Y-%m-%d %H:%M:%S') IS NOT NULL
GROUP BY 1

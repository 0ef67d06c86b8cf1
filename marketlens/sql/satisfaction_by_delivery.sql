SELECT delivery_category, count(*) AS "rows", avg(review_score) AS avg_review_score,
       CASE WHEN count(review_score) > 0
            THEN CAST(count(*) FILTER (WHERE review_score <= 2) AS DOUBLE) / count(review_score) END AS low_share
FROM fact GROUP BY 1

WITH m AS (SELECT DISTINCT customer_id, date_trunc('month', order_purchase_timestamp)::DATE AS month
           FROM fact WHERE customer_id IS NOT NULL),
     c AS (SELECT customer_id, min(month) AS cohort_month FROM m GROUP BY 1),
     s AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY 1)
SELECT c.cohort_month,
       CAST(date_diff('month', c.cohort_month, m.month) AS INTEGER) AS months_since,
       count(*) AS active, any_value(s.cohort_size) AS cohort_size
FROM m JOIN c USING (customer_id) JOIN s USING (cohort_month)
GROUP BY 1, 2

SELECT payment_type, count(*) AS "rows", count(DISTINCT order_id) AS orders,
       coalesce(sum(payment_value), 0) AS total_value, avg(payment_installments) AS avg_installments
FROM order_payments GROUP BY 1

SELECT order_id, payment_installments,
  CASE WHEN payment_installments IS NULL OR payment_installments = 1 THEN 'Cash/Single'
       WHEN payment_installments <= 3 THEN 'Short-term' WHEN payment_installments <= 6 THEN 'Medium-term'
       ELSE 'Long-term' END AS installment_category
FROM payment_summary

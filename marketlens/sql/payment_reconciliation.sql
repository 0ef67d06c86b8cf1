WITH it AS (SELECT order_id, sum(coalesce(price, 0) + coalesce(freight_value, 0)) AS items_total
            FROM (SELECT DISTINCT * FROM order_items) GROUP BY 1),
     pt AS (SELECT order_id, CAST(coalesce(sum(payment_value), 0) AS DECIMAL(28,2)) AS paid_total
            FROM (SELECT DISTINCT * FROM order_payments) GROUP BY 1)
SELECT it.order_id, it.items_total, pt.paid_total, pt.paid_total - it.items_total AS difference
FROM it JOIN pt ON it.order_id = pt.order_id
WHERE pt.paid_total - it.items_total <> 0

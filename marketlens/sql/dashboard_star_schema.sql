SELECT 'sales' AS "table", count(*) AS rows, count(*) AS matched FROM fact
UNION ALL SELECT 'products', count(DISTINCT product_id), count(product_id) FROM fact
UNION ALL SELECT 'customers', count(DISTINCT customer_id), count(customer_id) FROM fact
UNION ALL SELECT 'calendar', coalesce(max(CAST(order_purchase_timestamp AS DATE))
                                      - min(CAST(order_purchase_timestamp AS DATE)) + 1, 0), count(*) FROM fact

SELECT customer_id,
       CAST(date_diff('day', max(CAST(order_purchase_timestamp AS DATE)),
                      (SELECT max(CAST(order_purchase_timestamp AS DATE)) FROM fact)) AS INTEGER) AS recency_days,
       count(DISTINCT order_id) AS frequency, coalesce(sum(revenue), 0) AS monetary
FROM fact GROUP BY 1

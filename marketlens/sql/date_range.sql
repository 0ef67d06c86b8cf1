SELECT CAST(min(order_purchase_timestamp) AS DATE) AS first_date,
       CAST(max(order_purchase_timestamp) AS DATE) AS last_date,
       CAST(floor((epoch_us(max(order_purchase_timestamp)) - epoch_us(min(order_purchase_timestamp)))
                  / 86400000000) AS INTEGER) AS span_days
FROM fact

SELECT CAST(o.purchase_ts AS DATE) AS day, count(*) AS items,
       coalesce(sum(CASE WHEN i.price IS NOT NULL AND i.freight_value IS NOT NULL
                         THEN i.price + i.freight_value END), 0) AS revenue
FROM distinct_items i
JOIN (SELECT DISTINCT order_id, purchase_ts FROM parsed_orders
      WHERE order_status = 'delivered' AND purchase_ts IS NOT NULL) o ON i.order_id = o.order_id
GROUP BY 1

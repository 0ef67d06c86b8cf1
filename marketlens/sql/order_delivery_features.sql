SELECT order_id, d AS delivery_days,
  CASE WHEN d IS NULL THEN 'Unknown' WHEN d <= 7 THEN 'Fast' WHEN d <= 14 THEN 'Normal'
       WHEN d <= 21 THEN 'Slow' ELSE 'Very Slow' END AS delivery_category
FROM (SELECT DISTINCT order_id,
        CAST(floor((epoch_us(delivered_ts) - epoch_us(purchase_ts)) / 86400000000) AS INTEGER) AS d
      FROM parsed_orders)

SELECT order_id, order_item_id, price + freight_value AS revenue,
  CASE WHEN price <= 0 THEN NULL WHEN price <= 50 THEN 'Budget' WHEN price <= 150 THEN 'Mid-range'
       WHEN price <= 500 THEN 'Premium' WHEN price > 500 THEN 'Luxury' END AS price_segment,
  CAST(round_even(price * 23000, 0) AS BIGINT) AS price_vnd,
  CAST(round_even((price + freight_value) * 23000, 0) AS BIGINT) AS revenue_vnd
FROM distinct_items

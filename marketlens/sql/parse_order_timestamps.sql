SELECT order_id, purchase_ts, delivered_ts, purchase_ts IS NOT NULL AS purchase_valid FROM parsed_orders

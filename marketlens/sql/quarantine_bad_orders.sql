SELECT order_id,
  CASE WHEN customer_id IS NULL THEN 'null_customer'
       WHEN order_status IS NULL OR order_status NOT IN ('delivered', 'shipped', 'canceled', 'unavailable',
            'invoiced', 'processing', 'created', 'approved') THEN 'bad_status'
       WHEN purchase_ts IS NULL THEN 'bad_purchase_time'
       WHEN order_delivered_customer_date IS NOT NULL AND delivered_ts IS NULL THEN 'bad_delivery_time'
       WHEN delivered_ts < purchase_ts THEN 'delivered_before_purchase' END AS reason
FROM parsed_orders
WHERE reason IS NOT NULL

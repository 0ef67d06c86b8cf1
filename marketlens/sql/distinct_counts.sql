SELECT count(DISTINCT customer_id) AS customers, count(DISTINCT product_id) AS products,
       count(DISTINCT order_id) AS orders
FROM fact

SELECT product_id, product_weight_g,
  CASE WHEN product_weight_g IS NULL THEN 'Unknown' WHEN product_weight_g < 100 THEN 'Mini'
       WHEN product_weight_g < 500 THEN 'Regular' ELSE 'Large' END AS product_size
FROM products

SELECT "Metric", "Value" FROM (
  SELECT 1 AS pos, 'Total Orders' AS "Metric", format('{:,}', count(DISTINCT order_id)) AS "Value" FROM fact
  UNION ALL SELECT 2, 'Unique Customers', format('{:,}', count(DISTINCT customer_id)) FROM fact
  UNION ALL SELECT 3, 'Unique Products', format('{:,}', count(DISTINCT product_id)) FROM fact
  UNION ALL SELECT 4, 'Date Range', strftime(min(order_purchase_timestamp), '%Y-%m-%d') || ' to '
                                   || strftime(max(order_purchase_timestamp), '%Y-%m-%d') FROM fact
  UNION ALL SELECT 5, 'Total Revenue', '$' || format('{:,.2f}', CAST(coalesce(sum(revenue), 0) AS DOUBLE)) FROM fact
  UNION ALL SELECT 6, 'Average Order Value', '$' || format('{:.2f}', CAST(sum(revenue) AS DOUBLE) / count(revenue)) FROM fact
  UNION ALL SELECT 7, 'Average Review Score', format('{:.2f}', avg(review_score)) || '/5.0' FROM fact
  UNION ALL SELECT 8, 'Most Popular Category',
    (SELECT product_category_name_english FROM fact WHERE product_category_name_english IS NOT NULL
     GROUP BY 1 ORDER BY count(*) DESC, 1 ASC LIMIT 1)
  UNION ALL SELECT 9, 'Most Common Price Segment',
    (SELECT price_segment FROM fact WHERE price_segment IS NOT NULL GROUP BY 1
     ORDER BY count(*) DESC, CASE price_segment WHEN 'Budget' THEN 0 WHEN 'Mid-range' THEN 1
                                                WHEN 'Premium' THEN 2 ELSE 3 END LIMIT 1)
  UNION ALL SELECT 10, 'Data Retention Rate',
    format('{:.1f}', 100.0 * (SELECT count(*) FROM fact) / (SELECT count(*) FROM chosen_items)) || '%'
) ORDER BY pos

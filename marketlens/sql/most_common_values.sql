SELECT
  (SELECT product_category_name_english FROM fact WHERE product_category_name_english IS NOT NULL
   GROUP BY 1 ORDER BY count(*) DESC, 1 ASC LIMIT 1) AS category,
  (SELECT price_segment FROM fact WHERE price_segment IS NOT NULL GROUP BY 1
   ORDER BY count(*) DESC,
            CASE price_segment WHEN 'Budget' THEN 0 WHEN 'Mid-range' THEN 1
                               WHEN 'Premium' THEN 2 ELSE 3 END ASC LIMIT 1) AS price_segment

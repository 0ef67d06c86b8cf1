SELECT (SELECT count(*) FROM products p WHERE NOT EXISTS (
          SELECT 1 FROM category_translation t WHERE t.product_category_name = p.product_category_name))
         AS missing_translation,
       (SELECT count(DISTINCT product_category_name_english) FROM translated) AS categories

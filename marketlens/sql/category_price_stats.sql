WITH priced AS (
  SELECT t.product_category_name_english AS category, CAST(i.price AS DOUBLE) AS x
  FROM distinct_items i JOIN translated t ON i.product_id = t.product_id
  WHERE i.price IS NOT NULL AND t.product_category_name_english IS NOT NULL
),
ranked AS (
  SELECT category, x, row_number() OVER (PARTITION BY category ORDER BY x) - 1 AS k,
         count(*) OVER (PARTITION BY category) AS n
  FROM priced
),
picked AS (
  SELECT category, max(n) AS n,
         CAST(max(n) - 1 AS DOUBLE) * CAST(0.5 AS DOUBLE) AS h,
         max(CASE WHEN k = floor(CAST(n - 1 AS DOUBLE) * CAST(0.5 AS DOUBLE)) THEN x END) AS lo,
         max(CASE WHEN k = least(floor(CAST(n - 1 AS DOUBLE) * CAST(0.5 AS DOUBLE)) + 1, n - 1)
                  THEN x END) AS hi,
         min(x) AS min_price, max(x) AS max_price
  FROM ranked GROUP BY category
)
SELECT category, n AS items, min_price, lo + (hi - lo) * (h - floor(h)) AS median_price, max_price
FROM picked

WITH r AS (SELECT CAST(price AS DOUBLE) AS x,
                  row_number() OVER (ORDER BY CAST(price AS DOUBLE)) - 1 AS k, count(*) OVER () AS n
           FROM order_items WHERE price IS NOT NULL),
     pos AS (SELECT max(n) AS n,
                    CAST(max(n) - 1 AS DOUBLE) * CAST(0.01 AS DOUBLE) AS h1,
                    floor(CAST(max(n) - 1 AS DOUBLE) * CAST(0.01 AS DOUBLE)) AS f1,
                    CAST(max(n) - 1 AS DOUBLE) * CAST(0.99 AS DOUBLE) AS h2,
                    floor(CAST(max(n) - 1 AS DOUBLE) * CAST(0.99 AS DOUBLE)) AS f2 FROM r),
     b AS (SELECT lo1 + (hi1 - lo1) * (h1 - f1) AS lo, lo2 + (hi2 - lo2) * (h2 - f2) AS hi
           FROM (SELECT p.h1, p.f1, p.h2, p.f2,
                        max(CASE WHEN r.k = p.f1 THEN r.x END) AS lo1,
                        max(CASE WHEN r.k = least(p.f1 + 1, p.n - 1) THEN r.x END) AS hi1,
                        max(CASE WHEN r.k = p.f2 THEN r.x END) AS lo2,
                        max(CASE WHEN r.k = least(p.f2 + 1, p.n - 1) THEN r.x END) AS hi2
                 FROM pos p LEFT JOIN r ON TRUE GROUP BY p.h1, p.f1, p.h2, p.f2))
SELECT i.* FROM order_items i, b
WHERE CAST(i.price AS DOUBLE) >= b.lo AND CAST(i.price AS DOUBLE) <= b.hi

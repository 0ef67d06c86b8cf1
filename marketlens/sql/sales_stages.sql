translated AS (
  SELECT p.*, coalesce(t.product_category_name_english, p.product_category_name)
           AS product_category_name_english
  FROM products p
  LEFT JOIN category_translation t ON p.product_category_name = t.product_category_name
),
chosen_products AS (
  SELECT * FROM translated
  WHERE product_category_name_english IN ('health_beauty', 'perfumery', 'fashion_cosmetics',
                                          'fashion_bags_accessories', 'diapers_and_hygiene')
),
chosen_items AS (
  SELECT order_id, order_item_id, product_id, seller_id, shipping_limit_date, price, freight_value
  FROM order_items WHERE product_id IN (SELECT product_id FROM chosen_products)
),
payment_type_counts AS (
  SELECT order_id, payment_type, count(*) AS n FROM order_payments
  WHERE order_id IS NOT NULL AND payment_type IS NOT NULL GROUP BY order_id, payment_type
),
payment_mode AS (
  SELECT order_id, payment_type FROM (
    SELECT order_id, payment_type,
           row_number() OVER (PARTITION BY order_id ORDER BY n DESC, payment_type ASC) AS rn
    FROM payment_type_counts) WHERE rn = 1
),
payment_summary AS (
  SELECT s.order_id, s.payment_value, s.payment_installments,
         coalesce(m.payment_type, 'credit_card') AS payment_type
  FROM (SELECT order_id, CAST(coalesce(sum(payment_value), 0) AS DECIMAL(28,2)) AS payment_value,
               max(payment_installments) AS payment_installments
        FROM order_payments WHERE order_id IS NOT NULL GROUP BY order_id) s
  LEFT JOIN payment_mode m ON s.order_id = m.order_id
),
joined AS (
  SELECT ci.*, cp.product_category_name_english, cp.product_weight_g, cp.product_length_cm,
         cp.product_height_cm, cp.product_width_cm,
         o.customer_id, o.order_status, o.order_purchase_timestamp, o.order_delivered_customer_date,
         b.customer_city, b.customer_state, b.customer_zip_code_prefix,
         r.review_score, r.review_comment_message,
         ps.payment_value, ps.payment_installments, ps.payment_type
  FROM chosen_items ci
  LEFT JOIN chosen_products cp ON ci.product_id = cp.product_id
  LEFT JOIN shop_orders o ON ci.order_id = o.order_id
  LEFT JOIN buyers b ON o.customer_id = b.customer_id
  LEFT JOIN order_reviews r ON ci.order_id = r.order_id
  LEFT JOIN payment_summary ps ON ci.order_id = ps.order_id
),
parsed AS (
  SELECT * REPLACE (
    CASE WHEN regexp_full_match(order_purchase_timestamp,
                                '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') END
      AS order_purchase_timestamp,
    CASE WHEN regexp_full_match(order_delivered_customer_date,
                                '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN try_strptime(order_delivered_customer_date, '%Y-%m-%d %H:%M:%S') END
      AS order_delivered_customer_date)
  FROM joined
),
delivered AS (SELECT * FROM parsed WHERE order_status = 'delivered'),
complete AS (
  SELECT * FROM delivered
  WHERE customer_id IS NOT NULL AND price IS NOT NULL AND order_purchase_timestamp IS NOT NULL
),
deduped AS (SELECT DISTINCT * FROM complete),
price_ranked AS (
  SELECT CAST(price AS DOUBLE) AS x,
         row_number() OVER (ORDER BY CAST(price AS DOUBLE)) - 1 AS k,
         count(*) OVER () AS n
  FROM deduped WHERE price IS NOT NULL
),
price_pos AS (
  SELECT max(n) AS n,
         CAST(max(n) - 1 AS DOUBLE) * CAST(0.01 AS DOUBLE) AS h1,
         floor(CAST(max(n) - 1 AS DOUBLE) * CAST(0.01 AS DOUBLE)) AS f1,
         CAST(max(n) - 1 AS DOUBLE) * CAST(0.99 AS DOUBLE) AS h2,
         floor(CAST(max(n) - 1 AS DOUBLE) * CAST(0.99 AS DOUBLE)) AS f2
  FROM price_ranked
),
bounds AS (
  SELECT lo1 + (hi1 - lo1) * (h1 - f1) AS p01, lo2 + (hi2 - lo2) * (h2 - f2) AS p99
  FROM (SELECT p.h1, p.f1, p.h2, p.f2,
               max(CASE WHEN r.k = p.f1 THEN r.x END) AS lo1,
               max(CASE WHEN r.k = least(p.f1 + 1, p.n - 1) THEN r.x END) AS hi1,
               max(CASE WHEN r.k = p.f2 THEN r.x END) AS lo2,
               max(CASE WHEN r.k = least(p.f2 + 1, p.n - 1) THEN r.x END) AS hi2
        FROM price_pos p LEFT JOIN price_ranked r ON TRUE
        GROUP BY p.h1, p.f1, p.h2, p.f2)
),
trimmed AS (
  SELECT d.* FROM deduped d, bounds b
  WHERE CAST(d.price AS DOUBLE) >= b.p01 AND CAST(d.price AS DOUBLE) <= b.p99
),
review_med AS (SELECT median(CAST(review_score AS DOUBLE)) AS median FROM trimmed),
cleaned AS (
  SELECT t.* REPLACE (
    coalesce(CAST(t.review_score AS DOUBLE), m.median) AS review_score,
    CAST(coalesce(t.payment_value, t.price + t.freight_value) AS DECIMAL(28,2)) AS payment_value)
  FROM trimmed t, review_med m
),
fact AS (
  SELECT *,
    price + freight_value AS revenue,
    CAST(year(order_purchase_timestamp) AS INTEGER) AS order_year,
    CAST(month(order_purchase_timestamp) AS INTEGER) AS order_month,
    CAST(day(order_purchase_timestamp) AS INTEGER) AS order_day,
    CAST(isodow(order_purchase_timestamp) - 1 AS INTEGER) AS order_dayofweek,
    CAST(week(order_purchase_timestamp) AS INTEGER) AS order_week,
    strftime(order_purchase_timestamp, '%B') AS month_name,
    CAST(quarter(order_purchase_timestamp) AS INTEGER) AS quarter,
    CASE WHEN month(order_purchase_timestamp) IN (12, 1, 2) THEN 'Summer'
         WHEN month(order_purchase_timestamp) IN (3, 4, 5) THEN 'Fall'
         WHEN month(order_purchase_timestamp) IN (6, 7, 8) THEN 'Winter'
         ELSE 'Spring' END AS season,
    CASE WHEN month(order_purchase_timestamp) IN (12, 1, 2) THEN 'Q1-TetSeason'
         WHEN month(order_purchase_timestamp) IN (3, 4, 5) THEN 'Q2-SummerPrep'
         WHEN month(order_purchase_timestamp) IN (6, 7, 8) THEN 'Q3-MidYear'
         ELSE 'Q4-YearEnd' END AS vn_season,
    CASE WHEN price <= 0 THEN NULL WHEN price <= 50 THEN 'Budget'
         WHEN price <= 150 THEN 'Mid-range' WHEN price <= 500 THEN 'Premium'
         WHEN price > 500 THEN 'Luxury' END AS price_segment,
    CAST(round_even(price * 23000, 0) AS BIGINT) AS price_vnd,
    CAST(round_even((price + freight_value) * 23000, 0) AS BIGINT) AS revenue_vnd,
    CAST(floor((epoch_us(order_delivered_customer_date) - epoch_us(order_purchase_timestamp))
               / 86400000000) AS INTEGER) AS delivery_days,
    CASE WHEN order_delivered_customer_date IS NULL THEN 'Unknown'
         WHEN floor((epoch_us(order_delivered_customer_date) - epoch_us(order_purchase_timestamp))
                    / 86400000000) <= 7 THEN 'Fast'
         WHEN floor((epoch_us(order_delivered_customer_date) - epoch_us(order_purchase_timestamp))
                    / 86400000000) <= 14 THEN 'Normal'
         WHEN floor((epoch_us(order_delivered_customer_date) - epoch_us(order_purchase_timestamp))
                    / 86400000000) <= 21 THEN 'Slow'
         ELSE 'Very Slow' END AS delivery_category,
    CASE WHEN review_score IS NULL THEN 'No Review' WHEN review_score >= 4.5 THEN 'Excellent'
         WHEN review_score >= 4 THEN 'Good' WHEN review_score >= 3 THEN 'Average'
         ELSE 'Poor' END AS satisfaction,
    CASE WHEN product_weight_g IS NULL THEN 'Unknown' WHEN product_weight_g < 100 THEN 'Mini'
         WHEN product_weight_g < 500 THEN 'Regular' ELSE 'Large' END AS product_size,
    CASE WHEN isodow(order_purchase_timestamp) >= 6 THEN 1 ELSE 0 END AS is_weekend,
    CASE WHEN payment_installments IS NULL OR payment_installments = 1 THEN 'Cash/Single'
         WHEN payment_installments <= 3 THEN 'Short-term'
         WHEN payment_installments <= 6 THEN 'Medium-term'
         ELSE 'Long-term' END AS installment_category
  FROM cleaned
),
parsed_orders AS (
  SELECT order_id, customer_id, order_status, order_delivered_customer_date,
    CASE WHEN regexp_full_match(order_purchase_timestamp,
                                '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') END AS purchase_ts,
    CASE WHEN regexp_full_match(order_delivered_customer_date,
                                '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN try_strptime(order_delivered_customer_date, '%Y-%m-%d %H:%M:%S') END AS delivered_ts
  FROM shop_orders
),
distinct_items AS (SELECT DISTINCT * FROM order_items)

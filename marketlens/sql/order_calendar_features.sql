SELECT order_id,
  CAST(year(purchase_ts) AS INTEGER) AS order_year, CAST(month(purchase_ts) AS INTEGER) AS order_month,
  CAST(day(purchase_ts) AS INTEGER) AS order_day, CAST(isodow(purchase_ts) - 1 AS INTEGER) AS order_dayofweek,
  CAST(week(purchase_ts) AS INTEGER) AS order_week, strftime(purchase_ts, '%B') AS month_name,
  CAST(quarter(purchase_ts) AS INTEGER) AS quarter,
  CASE WHEN month(purchase_ts) IN (12, 1, 2) THEN 'Summer' WHEN month(purchase_ts) IN (3, 4, 5) THEN 'Fall'
       WHEN month(purchase_ts) IN (6, 7, 8) THEN 'Winter' ELSE 'Spring' END AS season,
  CASE WHEN month(purchase_ts) IN (12, 1, 2) THEN 'Q1-TetSeason'
       WHEN month(purchase_ts) IN (3, 4, 5) THEN 'Q2-SummerPrep'
       WHEN month(purchase_ts) IN (6, 7, 8) THEN 'Q3-MidYear' ELSE 'Q4-YearEnd' END AS vn_season,
  CASE WHEN isodow(purchase_ts) >= 6 THEN 1 ELSE 0 END AS is_weekend
FROM (SELECT DISTINCT order_id, purchase_ts FROM parsed_orders) WHERE purchase_ts IS NOT NULL

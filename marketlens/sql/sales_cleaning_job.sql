SELECT 'sales_fact' AS output, count(*) AS "rows" FROM fact
UNION ALL SELECT 'category_summary', count(DISTINCT product_category_name_english) FROM fact
UNION ALL SELECT 'monthly_trend', count(*) FROM (SELECT DISTINCT order_year, order_month FROM fact)
UNION ALL SELECT 'summary_statistics', 10

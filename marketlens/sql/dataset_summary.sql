SELECT count(*) AS "rows", 43 AS "columns",
       CAST(floor((epoch_us(max(order_purchase_timestamp)) - epoch_us(min(order_purchase_timestamp)))
                  / 86400000000) AS INTEGER) AS span_days,
       (SELECT CASE WHEN count(*) > 0 THEN 100.0 * (SELECT count(*) FROM fact) / count(*) END
        FROM chosen_items) AS retention_pct,
       coalesce(sum(revenue), 0) AS total_revenue,
       CAST(sum(revenue) AS DOUBLE) / count(revenue) AS mean_revenue
FROM fact

SELECT customer_state, count(*) AS "rows", coalesce(sum(price), 0) AS price_total,
       coalesce(sum(freight_value), 0) AS freight_total,
       CASE WHEN sum(CASE WHEN price IS NOT NULL AND freight_value IS NOT NULL THEN price + freight_value END) <> 0
            THEN CAST(sum(CASE WHEN price IS NOT NULL AND freight_value IS NOT NULL THEN freight_value END) AS DOUBLE)
                 / CAST(sum(CASE WHEN price IS NOT NULL AND freight_value IS NOT NULL THEN price + freight_value END) AS DOUBLE)
       END AS freight_share,
       CAST(sum(freight_value) AS DOUBLE) / count(freight_value) AS avg_freight
FROM fact GROUP BY 1

WITH facts AS (
    SELECT *, loaded_at >= date_trunc('hour', tick_time) + INTERVAL 1 HOUR AS late
    FROM gold_minute_prices
)
SELECT symbol_key, tick_time::DATE AS day, hour(tick_time)::INT AS hour,
       CASE WHEN bool_and(late) THEN 'insert' ELSE 'update' END AS action,
       count(*) FILTER (late) AS late_facts, avg(price) FILTER (NOT late) AS old_avg_price,
       avg(price) AS avg_price_by_hour, avg(volume_24h) AS avg_volume_24h_by_hour
FROM facts GROUP BY 1, 2, 3 HAVING bool_or(late)

SELECT symbol_key, hour(tick_time)::INT AS hour, tick_time::DATE AS day,
       avg(price) AS avg_price_by_hour, avg(volume_24h) AS avg_volume_24h_by_hour,
       count(*) AS fact_count
FROM (
    SELECT *, date_trunc('hour', tick_time) + INTERVAL 70 MINUTE AS closes_at,
           max(loaded_at) OVER () AS clock
    FROM gold_minute_prices
)
WHERE loaded_at < closes_at AND closes_at <= clock
GROUP BY ALL

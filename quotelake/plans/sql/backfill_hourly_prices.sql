SELECT symbol_key, hour(tick_time)::INT AS hour, tick_time::DATE AS day,
       avg(price) AS avg_price_by_hour, avg(volume_24h) AS avg_volume_24h_by_hour
FROM gold_minute_prices GROUP BY ALL

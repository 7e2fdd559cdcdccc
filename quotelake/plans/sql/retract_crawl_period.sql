SELECT symbol_key, hour(tick_time)::INT AS hour, tick_time::DATE AS day,
       avg(price) AS avg_price_by_hour, avg(volume_24h) AS avg_volume_24h_by_hour
FROM gold_minute_prices
WHERE tick_time < TIMESTAMP '2024-12-20 22:30:00' OR tick_time >= TIMESTAMP '2024-12-22 00:30:00'
GROUP BY ALL

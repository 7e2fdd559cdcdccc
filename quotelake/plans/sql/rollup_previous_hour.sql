SELECT symbol_key, 23 AS hour, DATE '2024-12-31' AS day, avg(price) AS avg_price_by_hour,
       avg(volume_24h) AS avg_volume_24h_by_hour
FROM gold_minute_prices
WHERE date_trunc('hour', tick_time) = TIMESTAMP '2024-12-31 23:00:00'
GROUP BY symbol_key

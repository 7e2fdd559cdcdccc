SELECT symbol_key, DATE '2024-12-31' AS day, avg(price) AS avg_price_by_day,
       avg(volume_24h) AS avg_volume_24h_by_day
FROM gold_minute_prices
WHERE tick_time::DATE = DATE '2024-12-31'
GROUP BY symbol_key

SELECT symbol_key, tick_time::DATE AS day, avg(price) AS avg_price_by_day,
       avg(volume_24h) AS avg_volume_24h_by_day
FROM gold_minute_prices GROUP BY ALL

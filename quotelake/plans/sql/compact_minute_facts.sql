SELECT *, tick_time::DATE AS day, tick_time::DATE < max(tick_time::DATE) OVER () AS closed
FROM gold_minute_prices

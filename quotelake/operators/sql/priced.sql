-- Facts with a usable price, and the highest of them per key and time.
priced AS (
    SELECT * FROM gold_minute_prices WHERE isfinite(price) AND price > 0
),
quotes AS (
    SELECT symbol_key, tick_time, max(price) AS price FROM priced GROUP BY ALL
)

WITH quotes AS (
    SELECT symbol_key, tick_time, max(price) AS price
    FROM gold_minute_prices
    WHERE isfinite(price) AND price > 0 AND loaded_at <= tick_time + INTERVAL 30 MINUTE
    GROUP BY ALL
)
SELECT *, lag(tick_time) OVER w AS previous_time, lag(price) OVER w AS previous_price,
       price / previous_price AS price_ratio
FROM quotes WINDOW w AS (PARTITION BY symbol_key ORDER BY tick_time)
QUALIFY previous_time >= tick_time - INTERVAL 60 MINUTE AND (price_ratio > 1.1 OR price_ratio < 0.9)

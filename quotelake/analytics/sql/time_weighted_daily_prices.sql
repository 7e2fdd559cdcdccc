WITH
-- include: priced
, held AS (
    SELECT *, epoch(least(
        lead(tick_time) OVER (PARTITION BY symbol_key ORDER BY tick_time),
        tick_time + INTERVAL 30 MINUTE,
        tick_time::DATE + INTERVAL 1 DAY
    ) - tick_time) AS duration
    FROM quotes
)
SELECT symbol_key, tick_time::DATE AS day, sum(price * duration) / sum(duration) AS weighted_price,
       sum(duration) AS covered_seconds
FROM held GROUP BY ALL

WITH
-- include: hourly_returns
SELECT symbol_key, hour_start, close AS close_price,
       list_reduce(history, lambda old, c: 2 / 13 * c + (1 - 2 / 13) * old) AS ema_fast,
       list_reduce(history, lambda old, c: 2 / 27 * c + (1 - 2 / 27) * old) AS ema_slow
FROM (
    SELECT *, list(close) OVER (PARTITION BY symbol_key ORDER BY hour_start) AS history FROM closes
)

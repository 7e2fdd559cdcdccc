WITH
-- include: hourly_returns
SELECT symbol_key, count(*) AS close_count, count(r) AS return_count,
       arg_max(close, hour_start) / arg_min(close, hour_start) AS price_ratio,
       stddev_samp(r) AS volatility, max(1 - close / peak) AS max_drawdown
FROM (SELECT *, max(close) OVER (PARTITION BY symbol_key ORDER BY hour_start) AS peak FROM closes)
LEFT JOIN returns USING (symbol_key, hour_start)
GROUP BY ALL

SELECT symbol, coin_name, count(*) AS tick_estimate, (sum(count(*)) OVER ())::BIGINT AS total_ticks
FROM silver_ticks WHERE symbol IS NOT NULL AND coin_name IS NOT NULL
GROUP BY symbol, coin_name
QUALIFY tick_estimate * 100 >= total_ticks

SELECT dimension, missing_key, count(*) AS fact_count, min(tick_time) AS first_time,
       max(tick_time) AS last_time
FROM (
    SELECT 'symbol' AS dimension, symbol_key AS missing_key, tick_time
    FROM gold_minute_prices ANTI JOIN gold_symbols USING (symbol_key)
    UNION ALL
    SELECT 'date', date_key, tick_time
    FROM gold_minute_prices ANTI JOIN gold_dates USING (date_key)
)
GROUP BY ALL

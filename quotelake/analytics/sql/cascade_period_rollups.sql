SELECT grain, period, symbol_key, count(*) AS fact_count, count(price) AS price_count,
       avg(price) AS avg_price, avg(volume_24h) AS avg_volume_24h
FROM gold_minute_prices JOIN (
    SELECT date_key, unnest(['week', 'month', 'quarter', 'year']) AS grain,
           unnest([strftime(date_trunc('week', thedate), '%Y-%m-%d'), theyearmonth, theyearquater,
                   theyear::VARCHAR]) AS period
    FROM gold_dates
) USING (date_key)
WHERE period IS NOT NULL
GROUP BY ALL

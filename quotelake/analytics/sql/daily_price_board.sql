WITH labels AS (
    FROM gold_symbols WHERE symbol IS NOT NULL AND coin_name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY symbol_key ORDER BY coin_name, symbol) = 1
)
SELECT symbol_key, date_key, symbol, coin_name, thedate, thedayname, count(*) AS fact_count,
       avg(price) AS avg_price, min(price) AS min_price, max(price) AS max_price,
       avg(market_cap) AS avg_market_cap, avg(volume_24h) AS avg_volume_24h
FROM gold_minute_prices LEFT JOIN labels USING (symbol_key) LEFT JOIN gold_dates USING (date_key)
GROUP BY ALL

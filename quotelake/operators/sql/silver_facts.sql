-- include: loadable_ticks
, to_hash AS (SELECT DISTINCT symbol, coin_name, coin_name AS text, 42 AS seed FROM loadable),
-- include: murmur_keys
, silver_facts AS (
    SELECT coalesce(stored_key, hashed_key) AS symbol_key, date_key, tick_time, price, pct_1h,
           pct_24h, pct_7d, market_cap, volume_24h, circulating_supply, batch_id
    FROM loadable
    JOIN hashed USING (symbol, coin_name)
    LEFT JOIN (
        SELECT symbol, coin_name, min(symbol_key) AS stored_key FROM gold_symbols GROUP BY ALL
    ) USING (symbol, coin_name)
)

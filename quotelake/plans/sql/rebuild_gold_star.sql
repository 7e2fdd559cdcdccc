WITH
-- include: loadable_ticks
, seeded AS (
    WITH to_hash AS (SELECT DISTINCT symbol, coin_name, symbol AS text, 42 AS seed FROM loadable),
-- include: murmur_keys
    SELECT symbol, coin_name, coin_name AS text, h AS seed FROM hashed
),
to_hash AS (FROM seeded),
-- include: murmur_keys
SELECT hashed_key AS symbol_key, symbol, coin_name, date_key, tick_time, price, pct_1h, pct_24h,
       pct_7d, market_cap, volume_24h, circulating_supply
FROM loadable JOIN hashed USING (symbol, coin_name)

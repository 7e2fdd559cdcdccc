WITH usable AS (
    SELECT symbol_key, tick_time, CASE WHEN isfinite(price) AND price > 0 THEN price END AS p,
           CASE WHEN isfinite(circulating_supply) AND circulating_supply > 0
               THEN circulating_supply END AS s
    FROM gold_minute_prices
),
lives AS (
    SELECT symbol_key, min(tick_time) AS entered, max(tick_time) AS last_seen,
           any_value(p ORDER BY tick_time, p DESC) AS first_price,
           any_value(s ORDER BY tick_time, s DESC) AS first_supply,
           any_value(p ORDER BY tick_time DESC, p DESC) AS last_price,
           any_value(s ORDER BY tick_time DESC, s DESC) AS last_supply
    FROM usable GROUP BY ALL
),
exits AS (
    SELECT lives.*, crawls.tick_time AS gone
    FROM lives ASOF JOIN (SELECT DISTINCT tick_time FROM usable) crawls ON last_seen < crawls.tick_time
),
handovers AS (
    SELECT o.symbol_key AS old_key, n.symbol_key AS new_key, gone AS renamed_at,
           o.last_supply AS circulating_supply, n.first_price / o.last_price AS price_ratio
    FROM exits o JOIN lives n ON n.entered = o.gone AND n.first_supply = o.last_supply
    QUALIFY count(*) OVER (PARTITION BY gone, o.last_supply) = 1
),
names AS (
    SELECT symbol_key, min(coin_name) AS name FROM gold_symbols WHERE symbol IS NOT NULL GROUP BY ALL
)
SELECT old_key, new_key, o.name AS old_name, n.name AS new_name, renamed_at, circulating_supply,
       price_ratio
FROM handovers
LEFT JOIN names o ON o.symbol_key = old_key
LEFT JOIN names n ON n.symbol_key = new_key
WHERE abs(price_ratio - 1) <= 0.25

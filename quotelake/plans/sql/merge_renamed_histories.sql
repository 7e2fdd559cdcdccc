WITH RECURSIVE renames AS (
-- include: detect_coin_renames
),
chains AS (
    SELECT new_key AS symbol_key, new_key AS current_key FROM renames
    WHERE new_key NOT IN (SELECT old_key FROM renames)
    UNION ALL
    SELECT old_key, current_key FROM renames JOIN chains ON new_key = symbol_key
)
SELECT coalesce(current_key, symbol_key) AS symbol_key, tick_time::DATE AS day,
       avg(price) AS avg_price_by_day, avg(volume_24h) AS avg_volume_24h_by_day,
       count(*) AS fact_count, coalesce(any_value(key_count), 1) AS key_count
FROM gold_minute_prices
LEFT JOIN (SELECT *, count(*) OVER (PARTITION BY current_key) AS key_count FROM chains)
    USING (symbol_key)
GROUP BY 1, 2

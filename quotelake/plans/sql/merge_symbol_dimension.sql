WITH to_hash AS (
    SELECT DISTINCT symbol, coin_name, coin_name AS text, 42 AS seed
    FROM silver_ticks ANTI JOIN gold_symbols USING (symbol, coin_name)
    WHERE symbol IS NOT NULL AND coin_name IS NOT NULL
),
-- include: murmur_keys
SELECT * FROM gold_symbols
UNION
SELECT hashed_key, symbol, coin_name FROM hashed

WITH RECURSIVE coins AS (
    SELECT * FROM (
        SELECT symbol, coin_name FROM gold_symbols
        UNION SELECT symbol, coin_name FROM warehouse_symbols
        UNION SELECT symbol, coin_name FROM silver_ticks
    )
    WHERE symbol IS NOT NULL AND coin_name IS NOT NULL
),
reached(symbol, coin_name, other_symbol, other_name) AS (
    SELECT *, * FROM coins
    UNION
    SELECT r.symbol, r.coin_name, c.symbol, c.coin_name
    FROM reached r JOIN coins c ON c.symbol = r.other_symbol OR c.coin_name = r.other_name
)
SELECT symbol, coin_name, first(other_symbol ORDER BY other_name, other_symbol) AS family_symbol,
       min(other_name) AS family_name, count(*) AS family_size
FROM reached GROUP BY ALL

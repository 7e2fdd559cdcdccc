SELECT symbol, coin_name, tick_time, loaded_at, price, pct_1h, pct_24h, pct_7d, market_cap,
       volume_24h, circulating_supply
FROM silver_ticks
WHERE symbol IS NOT NULL AND coin_name IS NOT NULL AND tick_time IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY symbol, coin_name
    ORDER BY tick_time DESC, loaded_at DESC, price DESC, pct_1h DESC, pct_24h DESC, pct_7d DESC,
             market_cap DESC, volume_24h DESC, circulating_supply DESC
) = 1

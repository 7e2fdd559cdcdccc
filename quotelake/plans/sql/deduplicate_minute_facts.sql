SELECT *, count(*) OVER (PARTITION BY symbol_key, tick_time) AS source_rows
FROM gold_minute_prices
QUALIFY row_number() OVER (
    PARTITION BY symbol_key, tick_time
    ORDER BY loaded_at DESC, batch_id DESC, price DESC, pct_1h DESC, pct_24h DESC, pct_7d DESC,
             market_cap DESC, volume_24h DESC, circulating_supply DESC, date_key DESC
) = 1

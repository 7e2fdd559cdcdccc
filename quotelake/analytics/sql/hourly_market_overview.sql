WITH coins AS (
    SELECT date_trunc('hour', tick_time) AS hour_start, symbol_key,
           first(market_cap ORDER BY tick_time DESC, market_cap DESC)
               FILTER (isfinite(market_cap) AND market_cap > 0) AS cap,
           first(volume_24h ORDER BY tick_time DESC, volume_24h DESC)
               FILTER (isfinite(volume_24h) AND volume_24h > 0) AS volume
    FROM gold_minute_prices GROUP BY ALL
)
SELECT hour_start, count(*) AS coin_count, sum(cap) AS total_market_cap,
       sum(volume) AS total_volume_24h,
       first(symbol_key ORDER BY cap DESC, symbol_key) FILTER (cap IS NOT NULL) AS leader_key,
       max(cap) / sum(cap) AS dominance
FROM coins GROUP BY ALL

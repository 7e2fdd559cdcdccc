SELECT loaded_at::DATE AS load_day, measure, count(*) AS row_count,
       count(*) - count(v) AS null_count, count(*) FILTER (v = 0) AS zero_count,
       count(DISTINCT v) FILTER (isfinite(v)) AS distinct_count,
       min(v) FILTER (isfinite(v)) AS min_value, max(v) FILTER (isfinite(v)) AS max_value
FROM silver_ticks UNPIVOT INCLUDE NULLS (
    v FOR measure IN (price, pct_1h, pct_24h, pct_7d, market_cap, volume_24h, circulating_supply)
)
GROUP BY ALL

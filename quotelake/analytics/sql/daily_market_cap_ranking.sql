WITH caps AS (
    SELECT tick_time::DATE AS day, symbol_key,
           first(market_cap ORDER BY tick_time DESC, market_cap DESC) AS closing_cap
    FROM gold_minute_prices WHERE isfinite(market_cap) AND market_cap > 0 GROUP BY ALL
),
ranked AS (
    SELECT *, rank() OVER (PARTITION BY day ORDER BY closing_cap DESC) AS cap_rank,
           closing_cap / sum(closing_cap) OVER (PARTITION BY day) AS cap_share
    FROM caps
)
SELECT r.*, p.cap_rank AS previous_rank
FROM ranked r LEFT JOIN ranked p ON p.symbol_key = r.symbol_key AND p.day = r.day - 1

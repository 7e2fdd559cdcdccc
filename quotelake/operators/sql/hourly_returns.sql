-- include: priced
, closes AS (
    SELECT symbol_key, date_trunc('hour', tick_time) AS hour_start,
           arg_max(price, tick_time) AS close
    FROM quotes GROUP BY ALL
),
returns AS (
    SELECT c.symbol_key, c.hour_start, ln(c.close / p.close) AS r
    FROM closes c
    JOIN closes p ON p.symbol_key = c.symbol_key AND p.hour_start = c.hour_start - INTERVAL 1 HOUR
)

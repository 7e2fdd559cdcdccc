-- include: hourly_returns
, correlations AS (
    SELECT a.symbol_key AS key_a, b.symbol_key AS key_b, count(*) AS shared_hours,
           corr(a.r, b.r) AS correlation
    FROM returns a JOIN returns b ON a.hour_start = b.hour_start AND a.symbol_key < b.symbol_key
    GROUP BY ALL
    HAVING count(*) >= 24 AND min(a.r) < max(a.r) AND min(b.r) < max(b.r)
)

WITH
-- include: priced
, closes AS (
    SELECT symbol_key, tick_time::DATE AS day, last(price ORDER BY tick_time, price) AS close,
           last(market_cap ORDER BY tick_time, market_cap)
               FILTER (isfinite(market_cap) AND market_cap > 0) AS cap
    FROM priced GROUP BY ALL
),
shares AS (SELECT *, cap / sum(cap) OVER (PARTITION BY day) AS share FROM closes)
SELECT t.day, count(*) AS coin_count, count(*) FILTER (t.close > y.close) AS advancing,
       count(*) FILTER (t.close < y.close) AS declining,
       count(*) FILTER (t.close = y.close) AS unchanged, sum(share * share) AS concentration
FROM shares t LEFT JOIN closes y ON y.symbol_key = t.symbol_key AND y.day = t.day - 1
GROUP BY ALL

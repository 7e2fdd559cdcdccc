WITH means AS (
    SELECT symbol_key, tick_time::DATE AS day, avg(price) AS price, avg(market_cap) AS cap
    FROM gold_minute_prices
    WHERE isfinite(price) AND price > 0 AND isfinite(market_cap) AND market_cap > 0
    GROUP BY ALL
),
numbered AS (SELECT *, dense_rank() OVER (ORDER BY day) AS day_no FROM means),
steps AS (
    SELECT n.day, count(p.symbol_key) AS member_count,
           coalesce(sum(p.cap * least(greatest(n.price / p.price, 0.5), 2)) / sum(p.cap), 1)
               AS day_factor
    FROM numbered n LEFT JOIN numbered p ON p.symbol_key = n.symbol_key AND p.day_no = n.day_no - 1
    GROUP BY ALL
)
SELECT *, 100 * product(day_factor) OVER (ORDER BY day) AS index_level FROM steps

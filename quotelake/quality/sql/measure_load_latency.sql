WITH delays AS (
    SELECT tick_time::DATE AS day, floor(epoch(loaded_at - tick_time))::BIGINT AS delay
    FROM gold_minute_prices
),
days AS (
    SELECT day, count(*) AS n, count(*) FILTER (delay <= 300) AS on_time_facts,
           list(delay ORDER BY delay) AS in_order
    FROM delays GROUP BY ALL
)
SELECT day, n AS fact_count, on_time_facts, in_order[(n * 50 + 99) // 100] AS median_seconds,
       in_order[(n * 95 + 99) // 100] AS p95_seconds, in_order[(n * 99 + 99) // 100] AS p99_seconds,
       in_order[n] AS max_seconds
FROM days

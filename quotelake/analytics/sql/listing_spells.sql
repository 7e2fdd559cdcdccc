WITH crawls AS (
    SELECT tick_time, row_number() OVER w AS crawl_no, lead(tick_time) OVER w AS next_time
    FROM (SELECT DISTINCT tick_time FROM gold_minute_prices) WINDOW w AS (ORDER BY tick_time)
),
islands AS (
    SELECT *, crawl_no - row_number() OVER (PARTITION BY symbol_key ORDER BY tick_time) AS island
    FROM (SELECT DISTINCT symbol_key, tick_time FROM gold_minute_prices)
    JOIN crawls USING (tick_time)
)
SELECT symbol_key, row_number() OVER (PARTITION BY symbol_key ORDER BY island)::INT AS spell_no,
       min(tick_time) AS first_time, max(tick_time) AS last_time, count(*) AS crawl_count,
       first(next_time ORDER BY tick_time DESC) AS left_at
FROM islands GROUP BY symbol_key, island

SELECT slot + INTERVAL 5 MINUTE AS gap_start, lead(slot) OVER (ORDER BY slot) AS gap_end,
       date_diff('minute', gap_start, gap_end) // 5 AS missed_crawls
FROM (SELECT DISTINCT time_bucket(INTERVAL 5 MINUTE, tick_time) AS slot FROM gold_minute_prices)
QUALIFY missed_crawls > 0

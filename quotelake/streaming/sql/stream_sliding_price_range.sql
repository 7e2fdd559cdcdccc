WITH
-- include: priced
SELECT symbol_key, time_bucket(INTERVAL 15 MINUTE, tick_time) - to_minutes(back) AS span_start,
       min(price) AS low_price, max(price) AS high_price, avg(price) AS avg_price,
       count(*) AS fact_count
FROM (SELECT *, unnest([0, 15, 30, 45]) AS back FROM priced)
WHERE loaded_at <= tick_time + INTERVAL 30 MINUTE
GROUP BY ALL

WITH sightings AS (
    SELECT *, lead(tick_time) OVER (PARTITION BY symbol_key ORDER BY tick_time) AS next_seen
    FROM (
        SELECT DISTINCT symbol_key, tick_time
        FROM gold_minute_prices WHERE loaded_at <= tick_time + INTERVAL 30 MINUTE
    )
)
SELECT symbol_key, tick_time AS last_seen, tick_time + INTERVAL 24 HOUR AS alert_time
FROM sightings
WHERE (next_seen IS NULL OR next_seen > alert_time)
    AND (SELECT max(loaded_at) FROM gold_minute_prices) > alert_time + INTERVAL 30 MINUTE

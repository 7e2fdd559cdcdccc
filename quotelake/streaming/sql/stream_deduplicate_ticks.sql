SELECT DISTINCT * EXCLUDE (batch_id, loaded_at)
FROM silver_ticks WHERE tick_time >= loaded_at - INTERVAL 24 HOUR

SELECT * FROM silver_ticks QUALIFY rank() OVER (ORDER BY loaded_at DESC, batch_id DESC) = 1

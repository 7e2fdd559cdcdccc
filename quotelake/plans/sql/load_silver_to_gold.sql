WITH
-- include: silver_facts
SELECT * FROM silver_facts ANTI JOIN gold_minute_prices USING (batch_id)

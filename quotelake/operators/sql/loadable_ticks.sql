-- The first delivery of each silver batch, as far as its ticks have a coin and a calendar day.
loadable AS (
    SELECT t.*, d.date_key
    FROM (FROM silver_ticks QUALIFY loaded_at = min(loaded_at) OVER (PARTITION BY batch_id)) t
    JOIN (SELECT thedate, min(date_key) AS date_key FROM gold_dates GROUP BY ALL) d
        ON d.thedate = t.tick_time::DATE
    WHERE symbol IS NOT NULL AND coin_name IS NOT NULL
)

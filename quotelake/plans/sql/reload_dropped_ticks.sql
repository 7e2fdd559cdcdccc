WITH added_dates AS (
    SELECT DISTINCT tick_time::DATE AS thedate, strftime(tick_time, '%Y%m%d')::BIGINT AS date_key
    FROM silver_ticks
    WHERE tick_time::DATE NOT IN (SELECT thedate FROM gold_dates)
)
FROM (
    WITH gold_dates AS (FROM added_dates),
-- include: silver_facts
    FROM silver_facts
)

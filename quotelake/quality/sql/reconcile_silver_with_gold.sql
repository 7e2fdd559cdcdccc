WITH classed AS (
    SELECT batch_id,
           CASE WHEN loaded_at > min(loaded_at) OVER (PARTITION BY batch_id) THEN 'retry'
                WHEN symbol IS NULL OR coin_name IS NULL THEN 'unnamed'
                WHEN tick_time IS NULL THEN 'timeless'
                WHEN tick_time::DATE IN (SELECT thedate FROM gold_dates) THEN 'loadable'
                ELSE 'off_calendar' END AS class
    FROM silver_ticks
)
SELECT batch_id, count(*) AS silver_rows,
       count(*) FILTER (class = 'retry') AS retry_rows,
       count(*) FILTER (class = 'unnamed') AS unnamed_rows,
       count(*) FILTER (class = 'timeless') AS timeless_rows,
       count(*) FILTER (class = 'off_calendar') AS off_calendar_rows,
       count(*) FILTER (class = 'loadable') AS loadable_rows,
       (SELECT count(*) FROM gold_minute_prices f WHERE f.batch_id = c.batch_id) AS gold_rows
FROM classed c GROUP BY batch_id

WITH
-- include: priced
, carried AS (
    SELECT *, time_bucket(INTERVAL 5 MINUTE, tick_time) + to_minutes(unnest(range(0, 65, 5)))
               AS grid_time
    FROM quotes
)
SELECT symbol_key, grid_time, arg_max(price, tick_time) AS price,
       date_sub('second', max(tick_time), grid_time) AS age_seconds
FROM carried
WHERE grid_time >= tick_time AND grid_time < tick_time + INTERVAL 60 MINUTE
GROUP BY 1, 2

WITH
-- include: priced
, wanted AS (
    SELECT *, tick_time - to_hours(hours) AS earlier
    FROM (SELECT DISTINCT symbol_key, tick_time, price, unnest([1, 24, 168]) AS hours FROM priced)
),
changes AS (
    SELECT w.*, CASE WHEN q.tick_time >= w.earlier - INTERVAL 30 MINUTE
                    THEN 100 * (w.price / q.price - 1) END AS change
    FROM wanted w ASOF LEFT JOIN quotes q
        ON q.symbol_key = w.symbol_key AND q.tick_time <= w.earlier
)
SELECT symbol_key, tick_time, price, max(change) FILTER (hours = 1) AS change_1h,
       max(change) FILTER (hours = 24) AS change_24h, max(change) FILTER (hours = 168) AS change_7d
FROM changes GROUP BY ALL

SELECT coalesce(thedayofweek, -1) AS weekday, coalesce(clock_hour, -1)::INT AS hour,
       count(*) AS fact_count, count(DISTINCT symbol_key) AS coin_count,
       avg(abs(pct_1h)) FILTER (isfinite(pct_1h)) AS avg_move
FROM (SELECT *, hour(tick_time) AS clock_hour FROM gold_minute_prices)
JOIN gold_dates USING (date_key)
WHERE thedayofweek BETWEEN 1 AND 7
GROUP BY CUBE (thedayofweek, clock_hour) HAVING count(*) > 0

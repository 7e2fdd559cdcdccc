WITH listed AS (
    SELECT DISTINCT symbol_key, date_trunc('week', tick_time)::DATE AS week FROM gold_minute_prices
),
debuts AS (
    SELECT symbol_key, date_trunc('week', min(tick_time))::DATE AS cohort_week
    FROM gold_minute_prices
    GROUP BY symbol_key
    HAVING min(tick_time) > (SELECT min(tick_time) FROM gold_minute_prices)
),
chances AS (
    SELECT *, unnest(range(((SELECT max(week) FROM listed) - cohort_week) // 7 + 1))::INTEGER
              AS weeks_later
    FROM debuts
)
SELECT cohort_week, weeks_later, count(week) AS listed_coins, count(*) AS cohort_size,
       count(week) / count(*) AS retention
FROM chances
LEFT JOIN listed ON listed.symbol_key = chances.symbol_key AND week = cohort_week + 7 * weeks_later
GROUP BY ALL

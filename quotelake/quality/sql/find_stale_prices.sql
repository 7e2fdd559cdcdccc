WITH
-- include: priced
, islands AS (
    SELECT *, row_number() OVER (PARTITION BY symbol_key ORDER BY tick_time)
            - row_number() OVER (PARTITION BY symbol_key, price ORDER BY tick_time) AS island
    FROM quotes
)
SELECT symbol_key, min(tick_time) AS first_time, max(tick_time) AS last_time, price,
       count(*) AS quote_count
FROM islands GROUP BY symbol_key, price, island
HAVING quote_count >= 6 AND last_time >= first_time + INTERVAL 2 HOUR

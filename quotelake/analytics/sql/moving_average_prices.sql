WITH
-- include: priced
SELECT DISTINCT ON (symbol_key, tick_time) symbol_key, tick_time,
       avg(price) OVER (w RANGE 3599999999 PRECEDING) AS avg_price_1h,
       avg(price) OVER (w RANGE 86399999999 PRECEDING) AS avg_price_24h,
       avg(price) OVER (w RANGE 604799999999 PRECEDING) AS avg_price_7d,
       count(*) OVER (w RANGE 86399999999 PRECEDING) AS facts_24h
FROM priced WINDOW w AS (PARTITION BY symbol_key ORDER BY epoch_us(tick_time))

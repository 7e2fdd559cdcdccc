WITH
-- include: priced
SELECT grain, symbol_key, date_trunc(grain, tick_time)::TIMESTAMP AS period_start,
       first(price ORDER BY tick_time, price DESC) AS open_price, max(price) AS high_price,
       min(price) AS low_price, first(price ORDER BY tick_time DESC, price DESC) AS close_price,
       count(DISTINCT tick_time) AS crawl_count
FROM (SELECT *, unnest(['hour', 'day']) AS grain FROM priced)
GROUP BY ALL

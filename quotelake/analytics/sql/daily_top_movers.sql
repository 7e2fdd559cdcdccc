WITH
-- include: priced
, days AS (
    SELECT tick_time::DATE AS day, symbol_key, arg_min(price, tick_time) AS open_price,
           arg_max(price, tick_time) AS close_price, close_price / open_price AS price_ratio
    FROM quotes GROUP BY 1, 2
)
SELECT day, if(price_ratio > 1, 'gainer', 'loser') AS side,
       row_number() OVER (
           PARTITION BY day, side ORDER BY if(price_ratio > 1, -1, 1) * price_ratio, symbol_key
       )::INT AS place,
       symbol_key, open_price, close_price, price_ratio
FROM days WHERE price_ratio <> 1 QUALIFY place <= 10

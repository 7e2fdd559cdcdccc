WITH
-- include: priced
, medians AS (
    SELECT symbol_key, tick_time::DATE AS day,
           list_sort(list(price))[(count(*) + 1) // 2] AS median_price
    FROM priced GROUP BY 1, 2 HAVING count(*) >= 5
)
SELECT p.symbol_key, tick_time, price, median_price, count(*) AS fact_count
FROM priced p JOIN medians m ON m.symbol_key = p.symbol_key AND m.day = p.tick_time::DATE
WHERE price > 4 * median_price OR price < median_price / 4
GROUP BY ALL

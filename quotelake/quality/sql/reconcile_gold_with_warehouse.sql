WITH g AS (
    SELECT date_key, symbol_key, tick_time, price, pct_1h, pct_24h, pct_7d, market_cap, volume_24h,
           circulating_supply
    FROM gold_minute_prices
),
w AS (FROM warehouse_minute_prices),
kinds AS (
    SELECT tick_time, 'gold' AS kind FROM g
    UNION ALL SELECT tick_time, 'warehouse' FROM w
    UNION ALL SELECT tick_time, 'matched' FROM (FROM g INTERSECT FROM w)
    UNION ALL SELECT tick_time, 'missing' FROM (FROM g EXCEPT FROM w)
    UNION ALL SELECT tick_time, 'extra' FROM (FROM w EXCEPT FROM g)
)
SELECT tick_time::DATE AS day,
       count(*) FILTER (kind = 'gold') AS gold_rows,
       count(*) FILTER (kind = 'warehouse') AS warehouse_rows,
       count(*) FILTER (kind = 'matched') AS matched_facts,
       count(*) FILTER (kind = 'missing') AS missing_facts,
       count(*) FILTER (kind = 'extra') AS extra_facts,
       warehouse_rows - matched_facts - extra_facts AS repeated_rows,
       missing_facts = 0 AND extra_facts = 0 AND repeated_rows = 0 AS in_sync
FROM kinds GROUP BY 1

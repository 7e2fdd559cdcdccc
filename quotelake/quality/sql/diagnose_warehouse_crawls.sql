WITH gold AS (
    SELECT DISTINCT date_key, symbol_key, * EXCLUDE (date_key, symbol_key, batch_id, loaded_at)
    FROM gold_minute_prices
),
parts AS (
    SELECT part, date_key, symbol_key, tick_time,
           COLUMNS('^(price|pct_.*|market_cap|volume_24h|circulating_supply)$')::FLOAT
    FROM (
        SELECT 'exact' AS part, * FROM (FROM gold INTERSECT FROM warehouse_minute_prices)
        UNION ALL SELECT 'gold', * FROM (FROM gold EXCEPT FROM warehouse_minute_prices)
        UNION ALL SELECT 'warehouse', * FROM (FROM warehouse_minute_prices EXCEPT FROM gold)
    )
),
alike AS (
    SELECT * EXCLUDE (part), count(*) FILTER (part = 'exact') AS n_exact,
           count(*) FILTER (part = 'gold') AS n_gold,
           count(*) FILTER (part = 'warehouse') AS n_warehouse
    FROM parts GROUP BY ALL
),
crawls AS (
    SELECT tick_time, sum(n_exact)::BIGINT AS exact_facts,
           sum(least(n_gold, n_warehouse))::BIGINT AS rounded_facts,
           sum(greatest(n_gold - n_warehouse, 0))::BIGINT AS missing_facts,
           sum(greatest(n_warehouse - n_gold, 0))::BIGINT AS unknown_facts
    FROM alike GROUP BY ALL
),
copies AS (
    SELECT tick_time, max(n) AS most FROM (
        SELECT *, count(*) AS n FROM warehouse_minute_prices GROUP BY ALL
    ) GROUP BY ALL
)
SELECT crawls.*, coalesce(most, 0) AS most_copies,
       CASE WHEN most IS NULL THEN 'missing' WHEN missing_facts > 0 THEN 'partial'
            WHEN unknown_facts > 0 THEN 'unknown' WHEN rounded_facts > 0 THEN 'rounded'
            WHEN most > 1 THEN 'repeated' ELSE 'ok' END AS status
FROM crawls LEFT JOIN copies USING (tick_time)

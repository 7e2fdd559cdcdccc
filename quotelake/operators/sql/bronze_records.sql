csv_lines AS (SELECT DISTINCT object_key, line_no, line_text FROM bronze_lines),
-- include: csv_records
, typed AS (
    SELECT *,
           CASE WHEN strftime(try_strptime(f[1], '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S') = f[1]
               THEN try_cast(f[1] AS TIMESTAMP) END AS tick_time,
           [CASE WHEN regexp_full_match(x, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
               THEN try_cast(x AS DOUBLE) END FOR x IN f[4:10]] AS n
    FROM records
),
bronze_ticks AS (
    SELECT object_key, line_no, tick_time, f[2] AS symbol, f[3] AS coin_name, n[1] AS price,
           n[2] AS pct_1h, n[3] AS pct_24h, n[4] AS pct_7d, n[5] AS market_cap,
           n[6] AS volume_24h, n[7] AS circulating_supply
    FROM typed
)

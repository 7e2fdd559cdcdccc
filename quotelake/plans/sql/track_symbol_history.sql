WITH sightings AS (
    SELECT coin_name, tick_time, min(symbol) AS symbol
    FROM silver_ticks
    WHERE symbol IS NOT NULL AND coin_name IS NOT NULL AND tick_time IS NOT NULL
    GROUP BY ALL
),
changes AS (
    FROM sightings
    QUALIFY symbol IS DISTINCT FROM lag(symbol) OVER (PARTITION BY coin_name ORDER BY tick_time)
)
SELECT coin_name, (row_number() OVER w)::INT AS version, symbol, tick_time AS valid_from,
       lead(tick_time) OVER w AS valid_to, valid_to IS NULL AS is_current
FROM changes WINDOW w AS (PARTITION BY coin_name ORDER BY tick_time)

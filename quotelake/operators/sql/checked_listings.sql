-- Every raw field with its value or its fault, and the lines without a fault.
raw_fields AS (
    SELECT file_path, line_no, field, raw_text,
           replace(substr(raw_text, strpos(raw_text, '$') + 1), ',', '') AS after_dollar,
           CASE
               WHEN field = 'price'
                   THEN replace(replace(after_dollar, '…', '000000000'), '...', '000000000')
               WHEN field IN ('market_cap', 'volume_24h') THEN replace(after_dollar, '$', '')
               WHEN field LIKE 'pct%' THEN replace(raw_text, '%', '')
               ELSE regexp_extract(replace(raw_text, ',', ''), '^[0-9]*')
           END AS remainder,
           try_cast(trim(remainder, ' ') AS DOUBLE) AS number,
           CASE
               WHEN field = 'tick_time' THEN CASE
                   WHEN strftime(try_strptime(raw_text, '%Y:%m:%d-%H:%M:%S'), '%Y:%m:%d-%H:%M:%S')
                       IS DISTINCT FROM raw_text THEN 'bad_time' END
               WHEN field IN ('price', 'market_cap', 'volume_24h') AND NOT contains(raw_text, '$')
                   THEN 'no_dollar'
               WHEN NOT regexp_full_match(remainder, '| *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                   THEN 'not_a_number'
           END AS reason
    FROM (
        UNPIVOT raw_listings
        ON tick_time, price, pct_1h, pct_24h, pct_7d, market_cap, volume_24h, circulating_supply
        INTO NAME field VALUE raw_text
    )
    WHERE raw_text <> ''
),
accepted AS (
    SELECT l.file_path, l.line_no, try_strptime(l.tick_time, '%Y:%m:%d-%H:%M:%S') AS tick_time,
           nullif(l.symbol, '') AS symbol, nullif(l.coin_name, '') AS coin_name,
           max(number) FILTER (field = 'price') AS price,
           max(number) FILTER (field = 'pct_1h') AS pct_1h,
           max(number) FILTER (field = 'pct_24h') AS pct_24h,
           max(number) FILTER (field = 'pct_7d') AS pct_7d,
           max(number) FILTER (field = 'market_cap') AS market_cap,
           max(number) FILTER (field = 'volume_24h') AS volume_24h,
           max(number) FILTER (field = 'circulating_supply') AS circulating_supply
    FROM raw_listings l LEFT JOIN raw_fields USING (file_path, line_no)
    GROUP BY ALL
    HAVING count(reason) = 0
)

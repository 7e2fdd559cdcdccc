WITH lines AS (
    SELECT file_path,
           CASE WHEN strftime(try_strptime(tick_time, '%Y:%m:%d-%H:%M:%S'), '%Y:%m:%d-%H:%M:%S')
               = tick_time THEN try_strptime(tick_time, '%Y:%m:%d-%H:%M:%S') END AS crawl,
           file_path = lag(file_path) OVER same_text AS is_repeated,
           file_path <> first(file_path) OVER same_text AS is_copied
    FROM raw_listings
    WINDOW same_text AS (
        PARTITION BY tick_time, symbol, coin_name, price, pct_1h, pct_24h, pct_7d, market_cap,
                     volume_24h, circulating_supply
        ORDER BY NOT regexp_matches(file_path, '(^|/)\d{8}-\d{6}\.csv$'), file_path, line_no
    )
),
crawls AS (
    SELECT file_path, first(crawl ORDER BY n DESC, crawl) AS crawl_time
    FROM (SELECT file_path, crawl, count(*) AS n FROM lines WHERE crawl IS NOT NULL GROUP BY ALL)
    GROUP BY ALL
)
SELECT file_path, count(*) AS line_count, count(*) FILTER (is_repeated) AS repeated_lines,
       count(*) FILTER (is_copied AND NOT is_repeated) AS copied_lines, crawl_time,
       strftime(crawl_time, '%Y%m%d-%H%M%S.csv') <> split_part(file_path, '/', -1) AS is_misnamed
FROM lines LEFT JOIN crawls USING (file_path)
GROUP BY ALL

WITH rejected AS (
    WITH
-- include: checked_listings
    FROM raw_listings ANTI JOIN accepted USING (file_path, line_no)
),
unpadded AS (
    SELECT file_path, line_no, symbol, coin_name, circulating_supply,
           regexp_replace(
               regexp_replace(
                   COLUMNS('^(tick_time|price|pct_.*|market_cap|volume_24h)$'),
                   '^[\s\v\x{a0}]+|[\s\v\x{a0}]+$', '', 'g'),
               '(?i)^[$]?([-–—]+|n/a)%?$', '')
    FROM rejected
),
repaired AS (
    SELECT file_path, line_no, symbol, coin_name, circulating_supply,
           regexp_replace(tick_time, '^(\d{4})-(\d\d)-(\d\d)[ T]', '\1:\2:\3-') AS tick_time,
           COLUMNS('^pct_').regexp_replace('^[<>]', '').replace(
               if(regexp_full_match(
                      COLUMNS('^pct_'), '[<>]?[+-]?([1-9]\d{0,2}(,\d{3})+|\d+)(\.\d+)? *%?'),
                  ',', ''),
               ''),
           COLUMNS(['price', 'market_cap', 'volume_24h'])
               .regexp_replace('^[$][\d.,]+[KMBT]([$]\d)', '\1')
               .regexp_replace('^(([1-9]\d{0,2}(,\d{3})+|\d+)(\.\d+)?(e\d+|[KMBT])?)$', '$\1')
               .regexp_replace('^([$]([1-9]\d{0,2}(,\d{3})+|\d+)(\.\d+)?)K$', '\1e3')
               .regexp_replace('^([$]([1-9]\d{0,2}(,\d{3})+|\d+)(\.\d+)?)M$', '\1e6')
               .regexp_replace('^([$]([1-9]\d{0,2}(,\d{3})+|\d+)(\.\d+)?)B$', '\1e9')
               .regexp_replace('^([$]([1-9]\d{0,2}(,\d{3})+|\d+)(\.\d+)?)T$', '\1e12')
    FROM unpadded
)
FROM (
    WITH raw_listings AS (FROM repaired),
-- include: checked_listings
    FROM accepted
)

SELECT symbol_key, count(*) AS coin_count, count(DISTINCT coin_name) AS name_count,
       if(name_count > 1, 'hash_collision', 'shared_name') AS cause,
       min(coin_name) AS first_name, max(coin_name) AS last_name,
       (SELECT count(*) FROM gold_minute_prices f WHERE f.symbol_key = s.symbol_key) AS fact_count
FROM (SELECT DISTINCT * FROM gold_symbols WHERE symbol IS NOT NULL AND coin_name IS NOT NULL) s
GROUP BY symbol_key HAVING count(*) > 1

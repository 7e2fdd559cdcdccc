WITH
-- include: hourly_returns
, paired AS (
    SELECT *, avg(own) OVER (PARTITION BY hour_start) AS market
    FROM (SELECT symbol_key, hour_start, least(greatest(r, -0.1), 0.1) AS own FROM returns)
)
SELECT symbol_key, count(*) AS return_count, regr_slope(own, market) AS beta,
       regr_intercept(own, market) AS alpha,
       CASE WHEN min(own) < max(own) THEN corr(own, market) ** 2 END AS r_squared
FROM paired GROUP BY symbol_key HAVING count(*) >= 24 AND min(market) < max(market)

WITH compared AS (
    SELECT symbol_key, tick_time, price, market_cap, circulating_supply,
           try(log10(price * circulating_supply / market_cap)) AS off, round(off)::INTEGER AS excess
    FROM gold_minute_prices
    WHERE COLUMNS(['price', 'market_cap', 'circulating_supply']) > 0
      AND isfinite(COLUMNS(['price', 'market_cap', 'circulating_supply']))
      AND abs(off - round(off)) <= log10(1.4)
),
measures AS (
    SELECT *, unnest(['price', 'market_cap', 'circulating_supply']) AS measure,
           unnest([price, market_cap, circulating_supply]) AS value,
           unnest([excess, -excess, excess]) AS shift
    FROM (SELECT *, count(*) AS fact_count FROM compared GROUP BY ALL)
),
ranges AS (
    SELECT bad.*,
           coalesce(min(sound.value) FILTER (sound.tick_time::DATE = bad.tick_time::DATE),
                    min(sound.value)) / 1.4 AS low,
           coalesce(max(sound.value) FILTER (sound.tick_time::DATE = bad.tick_time::DATE),
                    max(sound.value)) * 1.4 AS high
    FROM measures AS bad
    LEFT JOIN (FROM measures WHERE excess = 0) AS sound USING (symbol_key, measure)
    WHERE bad.excess <> 0
    GROUP BY ALL
),
judged AS (
    SELECT *, value / pow(10, shift) AS corrected,
           corrected BETWEEN low AND high AND value NOT BETWEEN low AND high AS explains
    FROM ranges
)
SELECT symbol_key, tick_time, price, market_cap, circulating_supply,
       if(count_if(explains) = 1, max(measure) FILTER (explains), NULL) AS wrong_measure,
       if(count_if(explains) = 1, max(shift) FILTER (explains), NULL) AS decimal_shift,
       if(count_if(explains) = 1, max(corrected) FILTER (explains), NULL) AS corrected_value,
       fact_count
FROM judged
GROUP BY ALL

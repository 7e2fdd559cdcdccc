WITH days AS (
    SELECT unnest(generate_series(
        make_date(year(min(tick_time)), 1, 1), make_date(year(max(tick_time)), 12, 31),
        INTERVAL 1 DAY
    ))::DATE AS d
    FROM silver_ticks
)
SELECT strftime(d, '%Y%m%d')::BIGINT AS date_key, d AS thedate, day(d)::INT AS theday,
       dayname(d) AS thedayname, week(d)::INT AS theweek, dayofweek(d)::INT + 1 AS thedayofweek,
       month(d)::VARCHAR AS themonth, monthname(d) AS themonthname, quarter(d)::INT AS thequarter,
       year(d)::INT AS theyear, strftime(d, '%m%Y') AS themonthyear,
       strftime(d, '%Y%m') AS theyearmonth, 'Q' || quarter(d) || '-' || year(d) AS thequarteryear,
       year(d) || '-Q' || quarter(d) AS theyearquater,
       date_trunc('month', d)::DATE AS thefirstofmonth, make_date(year(d), 12, 31) AS thelastofyear
FROM days ANTI JOIN gold_dates g ON g.thedate = d

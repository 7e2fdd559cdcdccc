WITH csv_lines AS (FROM calendar_lines),
-- include: csv_records
, readings AS (
    SELECT line_no, f,
           [CASE WHEN regexp_full_match(x, '[+-]?\d+') THEN try_cast(x AS BIGINT) END
               FOR x IN f] AS i,
           [CASE WHEN regexp_full_match(x, '\d{4}-\d\d-\d\d') THEN try_cast(x AS DATE) END
               FOR x IN f] AS d
    FROM records
)
SELECT i[1] AS date_key, d[2] AS thedate, try_cast(i[3] AS INT) AS theday, f[4] AS thedayname,
       try_cast(i[5] AS INT) AS theweek, try_cast(i[6] AS INT) AS thedayofweek, f[7] AS themonth,
       f[8] AS themonthname, try_cast(i[9] AS INT) AS thequarter, try_cast(i[10] AS INT) AS theyear,
       f[11] AS themonthyear, f[12] AS theyearmonth, f[13] AS thequarteryear,
       f[14] AS theyearquater, d[15] AS thefirstofmonth, d[16] AS thelastofyear
FROM readings
WHERE date_key IS NOT NULL AND thedate IS NOT NULL
QUALIFY line_no = min(line_no) OVER (PARTITION BY date_key)
    AND line_no = min(line_no) OVER (PARTITION BY thedate)

WITH names AS (
    SELECT coin_name AS name FROM gold_symbols UNION SELECT coin_name FROM silver_ticks
),
grams AS (
    SELECT *, count(*) OVER (PARTITION BY name) AS size
    FROM (
        SELECT DISTINCT name,
               substr(lower(name), unnest(range(1, length(lower(name)) - 1)), 3) AS gram
        FROM names
    )
)
SELECT a.name AS name_a, b.name AS name_b, count(*) / (a.size + b.size - count(*)) AS similarity
FROM grams a JOIN grams b ON a.gram = b.gram AND a.name < b.name
GROUP BY a.name, b.name, a.size, b.size
HAVING similarity >= 0.7::DOUBLE

WITH objects AS (
    SELECT object_key, max(modified_at) AS modified_at, count(DISTINCT line_no) AS line_count
    FROM bronze_lines GROUP BY ALL
),
prefixed AS (
    SELECT *, left(object_key, unnest(generate_series(1, length(object_key)))) AS prefix
    FROM objects
)
SELECT prefix, object_key AS newest_key, modified_at, line_count,
       count(*) OVER (PARTITION BY prefix) AS object_count
FROM prefixed WHERE prefix LIKE '%/'
QUALIFY row_number() OVER (PARTITION BY prefix ORDER BY modified_at DESC, object_key DESC) = 1

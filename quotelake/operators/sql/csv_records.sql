-- The records among `csv_lines`, with their unquoted fields in the list f; empty ones are null.
records AS (
    SELECT *, [
        nullif(CASE WHEN x LIKE '"%"' THEN replace(x[2:-2], '""', '"') ELSE x END, '')
        FOR x IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
    ] AS f
    FROM csv_lines WHERE line_no <> 1 AND line_text <> ''
)

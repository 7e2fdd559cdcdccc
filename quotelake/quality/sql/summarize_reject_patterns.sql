WITH
-- include: checked_listings
SELECT field, reason,
       regexp_replace(regexp_replace(raw_text, '\d[\d.,]*', '9', 'g'), '\pL{2,}', 'a', 'g') AS pattern,
       count(*) AS line_count, count(DISTINCT file_path) AS file_count, min(raw_text) AS example
FROM raw_fields
WHERE reason IS NOT NULL
GROUP BY ALL

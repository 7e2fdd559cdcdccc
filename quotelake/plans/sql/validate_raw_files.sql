WITH
-- include: checked_listings
, files AS (
    SELECT file_path, count(*) AS line_count, count(r.line_no) AS rejected_count,
           min(r.line_no) AS first_rejected_line, string_split(file_path, '/')[-1] AS name
    FROM raw_listings
    LEFT JOIN (SELECT DISTINCT file_path, line_no FROM raw_fields WHERE reason IS NOT NULL) r
        USING (file_path, line_no)
    GROUP BY file_path
)
SELECT * EXCLUDE (name),
       CASE WHEN regexp_full_match(name, '\d{8}-\d{6}\.csv')
           THEN concat_ws('/', name[1:4], name[5:6], name[7:8], name[10:]) END AS landing_path,
       rejected_count = 0 AND landing_path IS NOT NULL AS passed
FROM files

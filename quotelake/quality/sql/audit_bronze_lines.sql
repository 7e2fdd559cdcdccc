WITH
-- include: bronze_records
SELECT object_key, line_no,
       CASE WHEN len(f) < 10 THEN 'too_few_fields'
            WHEN len(f) > 10 THEN 'too_many_fields'
            WHEN f[1] IS NOT NULL AND tick_time IS NULL THEN 'bad_time'
            WHEN list_count(n) < list_count(f[4:10]) THEN 'bad_number' END AS reason,
       line_text
FROM typed WHERE reason IS NOT NULL

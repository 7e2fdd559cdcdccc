WITH
-- include: checked_listings
SELECT file_path, line_no, field, raw_text, reason FROM raw_fields WHERE reason IS NOT NULL

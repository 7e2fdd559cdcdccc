WITH
-- include: bronze_records
SELECT * FROM bronze_ticks

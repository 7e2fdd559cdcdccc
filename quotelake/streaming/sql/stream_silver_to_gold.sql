WITH
-- include: silver_facts
SELECT * FROM silver_facts

WITH
-- include: checked_listings
SELECT * FROM accepted

WITH
-- include: return_correlations
SELECT * FROM correlations WHERE correlation >= 0.8

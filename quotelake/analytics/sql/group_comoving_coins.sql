WITH RECURSIVE
-- include: return_correlations
, links AS (
    SELECT unnest([key_a, key_b]) AS one, unnest([key_b, key_a]) AS other
    FROM correlations WHERE correlation >= 0.7
),
reached(symbol_key, member) AS (
    SELECT symbol_key, symbol_key FROM returns GROUP BY ALL HAVING count(*) >= 24
    UNION
    SELECT symbol_key, other FROM reached JOIN links ON one = member
)
SELECT symbol_key, min(member) AS group_key, count(*) AS group_size,
       (SELECT count(*) FROM links WHERE one = symbol_key) AS link_count
FROM reached GROUP BY symbol_key

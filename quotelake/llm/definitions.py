"""DuckDB SQL reference implementations that the tests compare query results against."""

CROSS_SITE_LINES_REMOVED = r"""
WITH texts AS (
    SELECT doc_id, text, first_value(source) OVER (
        PARTITION BY text ORDER BY source IS NULL, doc_id NULLS FIRST, source) AS site
    FROM documents
),
lines AS (
    SELECT doc_id, site, line, line_no,
           trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS content
    FROM texts, unnest(string_split(text, chr(10))) WITH ORDINALITY AS split(line, line_no)
),
boilerplate AS (
    SELECT content FROM lines WHERE content <> '' GROUP BY 1 HAVING count(DISTINCT site) >= 10
),
cleaned AS (
    SELECT doc_id, count(boilerplate.content) > 0 AS changed,
           coalesce(string_agg(line, chr(10) ORDER BY line_no)
                    FILTER (boilerplate.content IS NULL), '') AS text
    FROM lines LEFT JOIN boilerplate ON boilerplate.content = lines.content
    GROUP BY doc_id
)
SELECT doc_id, cleaned.text, lang, source, if(changed, length(cleaned.text), n_chars) AS n_chars
FROM documents LEFT JOIN cleaned USING (doc_id)
"""

CONTAMINATION = r"""
WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)
),
phrases AS (
    SELECT id AS item_id, least(len(words), 13) AS width,
           unnest([array_to_string(words[i:i + 12], ' ')
                   FOR i IN range(1, greatest(len(words) - 11, 2))]) AS phrase
    FROM texts WHERE is_item AND len(words) > 0
),
windows AS (
    SELECT id, unnest(range(1, len(words) - width + 2)) AS start,
           unnest([array_to_string(words[i:i + width - 1], ' ')
                   FOR i IN range(1, len(words) - width + 2)]) AS phrase
    FROM texts, (SELECT DISTINCT width FROM phrases) WHERE NOT is_item
),
hits AS (
    SELECT id, len(list_distinct(flatten(list(range(start, start + width))))) AS n_hit,
           list_sort(list(DISTINCT item_id::VARCHAR)) AS items
    FROM windows JOIN phrases USING (phrase) GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
       coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
       coalesce(20 * n_hit >= len(words), false) AS contaminated
FROM texts LEFT JOIN hits USING (id) WHERE NOT is_item
"""

REPEATED_PASSAGES_REMOVED = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 11)) AS start,
           unnest([array_to_string(words[i:i + 12], ' ') FOR i IN range(1, len(words) - 11)]) AS run
    FROM texts
),
repeated AS (
    SELECT doc_id, start FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY run)
),
removed AS (SELECT DISTINCT doc_id, unnest(range(start, start + 13)) AS place FROM repeated),
kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
    ANTI JOIN removed USING (doc_id, place)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(text, '')) AS kept_sha256
FROM texts LEFT JOIN kept USING (doc_id)
"""

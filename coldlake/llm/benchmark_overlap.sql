-- uses: llm/folded_documents
WITH texts AS (
    SELECT doc_id, regexp_extract_all(folded, '(?:[a-z0-9]|[^\x00-\x7F])+') AS words
    FROM folded_documents
), items AS (
    SELECT item_id::VARCHAR AS item_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '(?:[a-z0-9]|[^\x00-\x7F])+') AS words, least(len(words), 10) AS width
    FROM benchmark WHERE len(words) > 0
), sought AS (
    SELECT item_id,
           unnest([words[n:n + width - 1] FOR n IN range(1, len(words) - width + 2)]) AS phrase
    FROM items
), onward AS (
    SELECT doc_id, start, list(word) OVER (
        PARTITION BY doc_id ORDER BY start ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS words
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS start FROM texts)
), windows AS (
    SELECT doc_id, start, width, words[1:width] AS phrase
    FROM onward JOIN (SELECT DISTINCT width FROM items) ON width <= len(words)
), hits AS (
    SELECT doc_id, item_id, unnest(range(start, start + width)) AS place
    FROM windows JOIN sought USING (phrase)
)
SELECT doc_id, len(words) AS n_words, count(DISTINCT place) AS n_hit,
       count(DISTINCT item_id) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
       n_hit > 0 AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words

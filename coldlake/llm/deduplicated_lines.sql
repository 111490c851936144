-- uses: llm/folded_documents
WITH lines AS (
    SELECT doc_id, unnest(string_split(given, chr(10))) AS line,
           generate_subscripts(string_split(given, chr(10)), 1) AS place,
           regexp_replace(unnest(string_split(folded, chr(10))),
                          '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS key
    FROM folded_documents
), judged AS (
    SELECT key, key <> '' AND count(DISTINCT doc_id) >= 10 AS common FROM lines GROUP BY key
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (common) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT common), ''))
           AS kept_sha256
FROM lines JOIN judged USING (key)
GROUP BY doc_id

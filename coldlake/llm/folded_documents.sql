-- Each text as given, with null as empty, and with A to Z lower-cased.
SELECT doc_id, coalesce(text, '') AS given,
       translate(given, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS folded
FROM documents

WITH payloads AS (
    SELECT page_id, url, coalesce(html, '') AS payload, sha1(payload) AS digest,
           min(page_id) OVER (PARTITION BY payload) AS first_id
    FROM pages
)
SELECT page_id, strlen(payload) AS payload_bytes,
       -- Base32: every ten hex digits give eight letters of five bits.
       array_to_string([
           'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[
               1 + ((('0x' || substr(digest, 1 + n // 8 * 10, 10))::BIGINT >> (35 - n % 8 * 5)) & 31)
           ] FOR n IN range(32)
       ], '') AS payload_digest,
       if(page_id = first_id, 'response', 'revisit') AS record_type,
       nullif(first_id, page_id) AS refers_to, url
FROM payloads

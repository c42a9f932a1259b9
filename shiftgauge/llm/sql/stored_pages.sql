-- The record that each page gets in an archive that holds every payload once.
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload FROM pages
), digested AS (
    SELECT page_id, strlen(payload) AS payload_bytes, unhex(sha1(payload))::BIT::VARCHAR AS bits,
           max(page_id) OVER (PARTITION BY payload) AS holder
    FROM payloads
)
SELECT page_id, payload_bytes,
       array_to_string([
           substr('ABCDEFGHIJKLMNOPQRSTUVWXYZ234567', ('0b' || substr(bits, n, 5))::INT + 1, 1)
           FOR n IN range(1, 160, 5)
       ], '') AS payload_digest,
       if(page_id = holder, 'response', 'revisit') AS record_type,
       nullif(holder, page_id) AS refers_to
FROM digested

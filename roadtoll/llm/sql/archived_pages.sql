-- What reading the archives back must give for each page. Base 32 takes five bits of the digest at a time.
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, unhex(sha1(payload))::BIT::VARCHAR AS bits,
        min(page_id) OVER (PARTITION BY coalesce(html, '')) AS first_id
    FROM pages
)
SELECT page_id, strlen(payload) AS payload_bytes,
    array_to_string(
        list_transform(
            range(32),
            lambda place: 'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[('0b' || substr(bits, 5 * place + 1, 5))::INT + 1]
        ),
        ''
    ) AS payload_digest,
    if(page_id = first_id, 'response', 'revisit') AS record_type, nullif(first_id, page_id) AS refers_to
FROM payloads

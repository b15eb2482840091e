-- The latest notice of each crash.
-- uses: decoded_notices
SELECT * FROM decoded_notices
WHERE crash_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY crash_id ORDER BY issued_at DESC NULLS LAST, update_id DESC
) = 1

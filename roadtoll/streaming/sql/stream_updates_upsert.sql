-- The notices that the stream ends with.
-- uses: winning_notices
SELECT crash_id, update_id, change_type, issued_at AT TIME ZONE 'UTC' AS issued_at,
    state, year, month, number_fatalities,
    change_type IS NOT DISTINCT FROM 'withdraw' AS is_withdrawn
FROM winning_notices

-- The time rows with malformed times set to midnight.
-- uses: dim_time
SELECT crash_id, year, month, if(is_bad, '00:00', time) AS time, is_bad AS time_was_bad,
    strftime(date, '%Y-%m-%d') AS iso_date
FROM (
    SELECT *, coalesce(NOT regexp_full_match(time, '[0-9]{2}:[0-9]{2}'), false) AS is_bad
    FROM dim_time
)

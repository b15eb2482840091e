-- The daily counts that the stream ends with.
-- uses: decoded_notices
SELECT (issued_at AT TIME ZONE 'UTC')::DATE AS issue_day, count(*) AS notice_count,
    count(*) FILTER (received_at > issued_at + INTERVAL 24 HOURS) AS late_count,
    count(*) FILTER (NOT is_checked) AS withdrawn_count,
    count(*) FILTER (is_checked AND (year IS NULL OR year NOT BETWEEN 2001 AND 2023))
        AS bad_year_count,
    count(*) FILTER (is_checked AND NOT regexp_full_match(time, '[0-9]{2}:[0-9]{2}'))
        AS bad_time_count,
    count(*) FILTER (is_checked AND sa4_name_2021 IS NULL AND national_lga_name_2021 IS NULL)
        AS unplaced_count
FROM (SELECT DISTINCT *, change_type IS DISTINCT FROM 'withdraw' AS is_checked FROM decoded_notices)
GROUP BY 1

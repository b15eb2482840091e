-- All staged crashes before the notices with the sign -1, and all after them with the sign 1.
-- uses: cleaned_crashes winning_notices
SELECT * EXCLUDE (digits) REPLACE (
        CASE WHEN regexp_full_match(time, '[0-9:]+')
            THEN lpad(digits, 4, '0')[1:2] || ':' || lpad(digits, 4, '0')[3:4]
            ELSE time
        END AS time
    ),
    CASE WHEN month BETWEEN 1 AND 12 THEN make_date(year, month, 1) END AS date
FROM (
    SELECT *,
        replace(regexp_replace(time, '^([0-9]{1,2}:[0-9]{2}):[0-9]{2}$', '\1'), ':', '') AS digits
    FROM (
        SELECT *, -1 AS sign FROM cleaned_crashes
        UNION ALL BY NAME
        SELECT *, 1 AS sign FROM cleaned_crashes ANTI JOIN winning_notices USING (crash_id)
        UNION ALL BY NAME
        SELECT *, 1 AS sign FROM winning_notices
        WHERE change_type IS DISTINCT FROM 'withdraw' AND year BETWEEN 2001 AND 2023
    )
)

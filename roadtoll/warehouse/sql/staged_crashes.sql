-- Cleaned crash rows with a standard time and date.
-- uses: cleaned_crashes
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
    FROM cleaned_crashes
)

-- The crashes in force after the notices.
-- uses: distinct_crashes winning_notices
SELECT crash_id, state, year, month, number_fatalities, speed_limit, national_lga_name_2021,
    update_id
FROM (
    SELECT * FROM distinct_crashes ANTI JOIN winning_notices USING (crash_id)
    UNION ALL BY NAME
    SELECT * FROM winning_notices
    WHERE change_type IS DISTINCT FROM 'withdraw' AND year BETWEEN 2001 AND 2023
)

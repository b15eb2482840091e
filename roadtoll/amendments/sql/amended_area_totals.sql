-- Each area's crashes and deaths per year, counted anew after the notices.
-- uses: distinct_crashes winning_notices
SELECT year, state, coalesce(sa4_name_2021, 'Unknown') AS sa4_name_2021,
    coalesce(national_lga_name_2021, 'Unknown') AS national_lga_name_2021,
    count(*) AS total_crashes, sum(number_fatalities)::BIGINT AS total_fatalities,
    (20000 * total_fatalities + sign(total_fatalities) * total_crashes)
        // (2 * total_crashes) / 100 AS fatality_rate_per_100
FROM (
    SELECT * FROM distinct_crashes ANTI JOIN winning_notices USING (crash_id)
    UNION ALL BY NAME
    SELECT * FROM winning_notices WHERE change_type IS DISTINCT FROM 'withdraw' AND year BETWEEN 2001 AND 2023
)
GROUP BY 1, 2, 3, 4

-- Rates by season, state and group of people killed.
-- uses: distinct_crashes cleaned_fatalities calendar_months
SELECT season, state, age_group, gender,
    count(*) AS total_crashes, sum(number_fatalities)::BIGINT AS total_fatalities,
    (20000 * total_fatalities + sign(total_fatalities) * total_crashes)
        // (2 * total_crashes) / 100 AS fatality_rate_per_100
FROM distinct_crashes
JOIN calendar_months USING (month)
JOIN (SELECT DISTINCT crash_id, age_group, gender FROM cleaned_fatalities) USING (crash_id)
GROUP BY ALL
ORDER BY fatality_rate_per_100 DESC, season, state, age_group, gender

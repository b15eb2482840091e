-- Every crash paired with every location row of its id.
-- uses: distinct_crashes dim_location
SELECT state,
    count(*) AS total_crashes, sum(number_fatalities)::BIGINT AS total_fatalities,
    (20000 * total_fatalities + sign(total_fatalities) * total_crashes)
        // (2 * total_crashes) / 100 AS fatality_rate_per_100
FROM (SELECT crash_id, number_fatalities FROM distinct_crashes)
JOIN dim_location USING (crash_id)
GROUP BY ALL
ORDER BY fatality_rate_per_100 DESC, state

-- Rates by time of day and of the week.
-- uses: distinct_crashes
SELECT time_of_day, day_of_week,
    count(*) AS total_crashes, sum(number_fatalities)::BIGINT AS total_fatalities,
    (20000 * total_fatalities + sign(total_fatalities) * total_crashes)
        // (2 * total_crashes) / 100 AS fatality_rate_per_100
FROM distinct_crashes
GROUP BY ALL
ORDER BY total_fatalities DESC, time_of_day, day_of_week

-- Crash ids and deaths per year.
-- uses: distinct_crashes
SELECT year, count(DISTINCT crash_id) AS total_crashes,
    sum(number_fatalities)::BIGINT AS total_fatalities
FROM distinct_crashes
GROUP BY year
ORDER BY year

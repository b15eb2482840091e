-- Totals for every subset of five dimensions.
-- uses: distinct_crashes calendar_months
SELECT grouping(year, state, season, time_of_day, crash_type)::INTEGER AS grouping_mask,
    year, state, season, time_of_day, crash_type,
    count(*) AS total_crashes, sum(number_fatalities)::BIGINT AS total_fatalities,
    (20000 * total_fatalities + sign(total_fatalities) * total_crashes)
        // (2 * total_crashes) / 100 AS fatality_rate_per_100
FROM distinct_crashes
LEFT JOIN calendar_months USING (month)
GROUP BY CUBE (year, state, season, time_of_day, crash_type)
HAVING count(*) > 0

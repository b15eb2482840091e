-- One state by road condition.
-- uses: distinct_crashes
SELECT speed_limit, national_road_type,
    count(*) AS total_crashes, sum(number_fatalities)::BIGINT AS total_fatalities,
    (20000 * total_fatalities + sign(total_fatalities) * total_crashes)
        // (2 * total_crashes) / 100 AS fatality_rate_per_100
FROM distinct_crashes
WHERE state = 'NSW'
GROUP BY ALL

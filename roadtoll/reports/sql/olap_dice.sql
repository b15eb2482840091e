-- Chosen states, tourism seasons and speed limits.
-- uses: distinct_crashes calendar_months
SELECT state, tourism_season, speed_limit, crash_type,
    count(*) AS total_crashes, sum(number_fatalities)::BIGINT AS total_fatalities,
    (20000 * total_fatalities + sign(total_fatalities) * total_crashes)
        // (2 * total_crashes) / 100 AS fatality_rate_per_100
FROM distinct_crashes
JOIN calendar_months USING (month)
WHERE state IN ('NSW', 'Vic', 'Qld') AND speed_limit IN (80, 100, 110)
    AND tourism_season IN ('Peak', 'Secondary Peak')
GROUP BY ALL

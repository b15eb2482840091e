-- Every crash paired with every time row of its month.
-- uses: distinct_crashes dim_time
SELECT if(christmas_period = 'Yes' OR easter_period = 'Yes', 'Holiday', 'Non-Holiday')
        AS holiday_status,
    count(*) AS total_crashes, sum(number_fatalities)::BIGINT AS total_fatalities,
    (20000 * total_fatalities + sign(total_fatalities) * total_crashes)
        // (2 * total_crashes) / 100 AS fatality_rate_per_100
FROM (SELECT year, month, number_fatalities FROM distinct_crashes WHERE month BETWEEN 1 AND 12)
JOIN dim_time USING (year, month)
GROUP BY ALL
ORDER BY total_fatalities DESC, holiday_status

-- Every crash paired with the victim whose id is its victim count.
-- uses: legacy_facts dim_driver
SELECT age_group, gender,
    count(*) AS total_crashes, sum(number_fatalities)::BIGINT AS total_fatalities,
    (20000 * total_fatalities + sign(total_fatalities) * total_crashes)
        // (2 * total_crashes) / 100 AS fatality_rate_per_100
FROM legacy_facts
JOIN dim_driver ON driver_count = driver_id
GROUP BY ALL
ORDER BY fatality_rate_per_100 DESC, age_group, gender

-- Subtotals along the geography, under conformed names.
-- uses: distinct_crashes place_names_conform
SELECT (3 - bit_count(grouping(clean_state, clean_sa4_name, clean_lga_name)))::INTEGER AS depth,
    clean_state, clean_sa4_name, clean_lga_name,
    count(*) AS total_crashes, sum(number_fatalities)::BIGINT AS total_fatalities,
    (20000 * total_fatalities + sign(total_fatalities) * total_crashes)
        // (2 * total_crashes) / 100 AS fatality_rate_per_100
FROM distinct_crashes AS crash
JOIN (SELECT DISTINCT * EXCLUDE (crash_id, national_remoteness_areas) FROM place_names_conform) AS place
    ON place.state IS NOT DISTINCT FROM crash.state
    AND place.sa4_name_2021 = coalesce(crash.sa4_name_2021, 'Unknown')
    AND place.national_lga_name_2021 = coalesce(crash.national_lga_name_2021, 'Unknown')
GROUP BY ROLLUP (clean_state, clean_sa4_name, clean_lga_name)
HAVING count(*) > 0

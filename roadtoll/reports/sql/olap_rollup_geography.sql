-- Subtotals along the geography.
-- uses: distinct_crashes
SELECT (3 - bit_count(grouping(state, sa4_name_2021, national_lga_name_2021)))::INTEGER AS depth,
    state, sa4_name_2021, national_lga_name_2021,
    count(*) AS total_crashes, sum(number_fatalities)::BIGINT AS total_fatalities,
    (20000 * total_fatalities + sign(total_fatalities) * total_crashes)
        // (2 * total_crashes) / 100 AS fatality_rate_per_100
FROM (
    SELECT state, coalesce(sa4_name_2021, 'Unknown') AS sa4_name_2021,
        coalesce(national_lga_name_2021, 'Unknown') AS national_lga_name_2021, number_fatalities
    FROM distinct_crashes
)
GROUP BY ROLLUP (state, sa4_name_2021, national_lga_name_2021)
HAVING count(*) > 0

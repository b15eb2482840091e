-- One wide row per crash.
-- uses: distinct_crashes dim_season dim_population dim_lga dim_driver
WITH killed AS (
    SELECT crash_id, count(*) AS victims, min(age) AS youngest_age,
        list_sort(list_distinct(list(road_user))) AS kinds
    FROM dim_driver
    GROUP BY crash_id
)
SELECT crash_id, year, month, crash.state, time_of_day, crash_type, speed_limit, number_fatalities,
    season, tourism_season,
    national_remoteness_areas AS remoteness_area, dim_population.population AS area_population,
    coalesce(national_lga_name_2021, 'Unknown') AS lga_name, dim_lga.population AS lga_population,
    coalesce(victims, 0) AS victim_count, youngest_age, coalesce(kinds, []) AS road_users
FROM distinct_crashes AS crash
LEFT JOIN dim_season USING (year, month)
LEFT JOIN dim_population ON dim_population.remoteness_area = national_remoteness_areas
LEFT JOIN dim_lga ON dim_lga.lga_name = national_lga_name_2021
LEFT JOIN killed USING (crash_id)

-- Crashes and severe crashes per combination of six circumstances.
-- uses: distinct_crashes
SELECT list_sort(list_distinct([
        'day_of_week=' || day_of_week,
        'time_of_day=' || time_of_day,
        'crash_type=' || crash_type,
        'speed_limit=' || speed_limit,
        'national_road_type=' || national_road_type,
        'articulated_truck_involvement=' || articulated_truck_involvement
    ])) AS items,
    count(*) AS crashes, count(*) FILTER (number_fatalities >= 2) AS severe
FROM distinct_crashes
WHERE number_fatalities IS NOT NULL
GROUP BY 1

-- The distinct rows of each dimension that only a load before the notices, or only one after them, would give.
-- uses: crashes_before_and_after
SELECT table_name, * EXCLUDE (table_name, sign), sum(DISTINCT sign)::BIGINT AS row_change
FROM (
    SELECT 'dim_location' AS table_name, sign, crash_id, state, national_remoteness_areas,
        coalesce(sa4_name_2021, 'Unknown') AS sa4_name_2021,
        coalesce(national_lga_name_2021, 'Unknown') AS national_lga_name_2021
    FROM crashes_before_and_after
    UNION ALL BY NAME
    SELECT 'dim_vehicle' AS table_name, sign, crash_id, bus_involvement, heavy_rigid_truck_involvement,
        articulated_truck_involvement
    FROM crashes_before_and_after
    UNION ALL BY NAME
    SELECT 'dim_road_condition' AS table_name, sign, crash_id, speed_limit, national_road_type
    FROM crashes_before_and_after
    UNION ALL BY NAME
    SELECT 'dim_time' AS table_name, sign, crash_id, month, year, dayweek, time, day_of_week, time_of_day,
        christmas_period, easter_period, date
    FROM crashes_before_and_after
    UNION ALL BY NAME
    SELECT 'dim_crash_type' AS table_name, sign, crash_id, crash_type, number_fatalities
    FROM crashes_before_and_after
)
GROUP BY ALL
HAVING row_change <> 0

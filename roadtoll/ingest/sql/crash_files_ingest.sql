-- The typed rows of the crash deliveries.
-- uses: accepted_records
SELECT file_name,
    wholes['crash_id'] AS crash_id,
    texts['state'] AS state,
    texts['year'] AS year,
    TRY_CAST(wholes['month'] AS INTEGER) AS month,
    texts['dayweek'] AS dayweek,
    texts['day_of_week'] AS day_of_week,
    texts['time'] AS time,
    texts['time_of_day'] AS time_of_day,
    texts['christmas_period'] AS christmas_period,
    texts['easter_period'] AS easter_period,
    texts['crash_type'] AS crash_type,
    wholes['number_fatalities'] AS number_fatalities,
    texts['bus_involvement'] AS bus_involvement,
    texts['heavy_rigid_truck_involvement'] AS heavy_rigid_truck_involvement,
    texts['articulated_truck_involvement'] AS articulated_truck_involvement,
    TRY_CAST(wholes['speed_limit'] AS INTEGER) AS speed_limit,
    texts['national_road_type'] AS national_road_type,
    texts['national_remoteness_areas'] AS national_remoteness_areas,
    texts['sa4_name_2021'] AS sa4_name_2021,
    texts['national_lga_name_2021'] AS national_lga_name_2021
FROM accepted_records
WHERE table_name = 'crash_file_lines'

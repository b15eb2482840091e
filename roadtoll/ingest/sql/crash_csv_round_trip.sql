-- The raw crashes with empty text as null.
SELECT * REPLACE (
    nullif(state, '') AS state,
    nullif(year, '') AS year,
    nullif(dayweek, '') AS dayweek,
    nullif(day_of_week, '') AS day_of_week,
    nullif(time, '') AS time,
    nullif(time_of_day, '') AS time_of_day,
    nullif(christmas_period, '') AS christmas_period,
    nullif(easter_period, '') AS easter_period,
    nullif(crash_type, '') AS crash_type,
    nullif(bus_involvement, '') AS bus_involvement,
    nullif(heavy_rigid_truck_involvement, '') AS heavy_rigid_truck_involvement,
    nullif(articulated_truck_involvement, '') AS articulated_truck_involvement,
    nullif(national_road_type, '') AS national_road_type,
    nullif(national_remoteness_areas, '') AS national_remoteness_areas,
    nullif(sa4_name_2021, '') AS sa4_name_2021,
    nullif(national_lga_name_2021, '') AS national_lga_name_2021
)
FROM crashes

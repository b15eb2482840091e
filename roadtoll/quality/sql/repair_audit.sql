-- Faults before and after each repair.
-- uses: driver_age_repair location_missing_repair dim_time time_repair
SELECT 'driver_age_repair' AS repair_name, 'age' AS column_name,
    count(*) AS rows_before, count(*) AS rows_after,
    count(*) FILTER (age_was_null) AS faults_before,
    count(age_group) FILTER (age_was_null) AS faults_with_helper,
    count(*) - count(age) AS faults_after
FROM driver_age_repair
UNION ALL
SELECT 'location_missing_repair', 'sa4_name_2021', count(*), count(*),
    count(*) FILTER (sa4_filled), count(*) FILTER (sa4_filled AND NOT lga_filled),
    count(*) - count(sa4_name_2021)
FROM location_missing_repair
UNION ALL
SELECT 'location_missing_repair', 'national_lga_name_2021', count(*), count(*),
    count(*) FILTER (lga_filled), count(*) FILTER (lga_filled AND NOT sa4_filled),
    count(*) - count(national_lga_name_2021)
FROM location_missing_repair
UNION ALL
SELECT 'time_repair', 'time', count(*), (SELECT count(*) FROM time_repair),
    count(*) FILTER (NOT regexp_full_match(time, '[0-9]{2}:[0-9]{2}')),
    count(time_of_day) FILTER (NOT regexp_full_match(time, '[0-9]{2}:[0-9]{2}')),
    (SELECT count(*) FROM time_repair WHERE NOT regexp_full_match(time, '[0-9]{2}:[0-9]{2}'))
FROM dim_time

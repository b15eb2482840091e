-- How well each key of the declared fact table holds.
-- uses: keyed_fact_build dim_time dim_season dim_location dim_crash_type dim_road_condition
-- uses: dim_vehicle dim_driver dim_lga
WITH fact_table AS (
    SELECT fact_id, time_id, season_id, location_id, crash_id AS crash_type_id, road_condition_id,
        vehicle_id, population_id, lga_id,
        (SELECT min(driver_id) FROM dim_driver WHERE crash_id = fact.crash_id) AS driver_id
    FROM keyed_fact_build AS fact
), used AS (
    SELECT * FROM (SELECT COLUMNS(*)::VARCHAR FROM fact_table)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
), referred(column_name, value) AS (
    SELECT 'fact_id', fact_id::VARCHAR FROM fact_table
    UNION ALL SELECT 'time_id', year::BIGINT * 100 + month FROM dim_time
    UNION ALL SELECT 'season_id', season_id FROM dim_season
    UNION ALL SELECT 'location_id', crash_id FROM dim_location
    UNION ALL SELECT 'crash_type_id', crash_id FROM dim_crash_type
    UNION ALL SELECT 'road_condition_id', crash_id FROM dim_road_condition
    UNION ALL SELECT 'vehicle_id', crash_id FROM dim_vehicle
    UNION ALL SELECT 'driver_id', driver_id FROM dim_driver
    UNION ALL SELECT 'population_id', population_id FROM state_populations
    UNION ALL SELECT 'lga_id', lga_id FROM dim_lga
)
SELECT column_name, count(used.column_name) AS total_rows,
    total_rows - count(value) AS null_rows,
    count(value) FILTER (matches IS NULL) AS orphan_rows,
    count(*) FILTER (matches > 1) AS ambiguous_rows
FROM (DESCRIBE FROM fact_table)
LEFT JOIN used USING (column_name)
LEFT JOIN (SELECT *, count(*) AS matches FROM referred GROUP BY ALL) USING (column_name, value)
GROUP BY column_name

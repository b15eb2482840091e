-- The keyed fact table.
-- uses: distinct_crashes dim_season dim_lga dim_driver
WITH crash AS (
    SELECT *,
        CASE WHEN crash_id > 9999 THEN (crash_id::VARCHAR)[1:4]::INTEGER END AS id_year,
        CASE WHEN crash_id > 9999 THEN
            ['NSW', 'VIC', 'QLD', 'SA', 'WA', 'TAS', 'NT', 'ACT'][(crash_id::VARCHAR)[5]::INTEGER]
        END AS id_state
    FROM distinct_crashes
)
SELECT row_number() OVER (ORDER BY crash_id, time_id, lga_id, number_fatalities) AS fact_id,
    crash_id, time_id, crash_id AS location_id, crash_id AS road_condition_id, season_id,
    crash_id AS vehicle_id,
    (SELECT count(*) FROM dim_driver WHERE dim_driver.crash_id = crash.crash_id) AS driver_count,
    (
        SELECT min(population_id) FROM state_populations AS listed
        WHERE upper(listed.state) = id_state AND listed.year = id_year
    ) AS population_id,
    lga_id, number_fatalities AS fatalities,
    if(id_year IS NULL, NULL, count(*) OVER same_year) AS yearly_crash_count,
    if(id_year IS NULL, NULL, sum(number_fatalities) OVER same_year)::BIGINT
        AS yearly_fatality_count,
    make_date(id_year, 1, 1) AS crash_date
FROM crash
LEFT JOIN dim_season USING (year, month)
LEFT JOIN dim_lga ON lga_name = national_lga_name_2021
WINDOW same_year AS (PARTITION BY id_year)

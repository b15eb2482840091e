-- The crashes as the dimensions alone give them, with their keys.
-- uses: dim_crash_type dim_location dim_time dim_vehicle dim_road_condition dim_driver dim_lga
WITH cells AS (
    FROM (SELECT crash_id, COLUMNS(* EXCLUDE crash_id)::VARCHAR FROM dim_location)
        UNPIVOT INCLUDE NULLS (text FOR name IN (COLUMNS(* EXCLUDE crash_id)))
    UNION
    FROM (SELECT crash_id, COLUMNS(* EXCLUDE crash_id)::VARCHAR FROM dim_time)
        UNPIVOT INCLUDE NULLS (text FOR name IN (COLUMNS(* EXCLUDE crash_id)))
    UNION
    FROM (SELECT crash_id, COLUMNS(* EXCLUDE crash_id)::VARCHAR FROM dim_vehicle)
        UNPIVOT INCLUDE NULLS (text FOR name IN (COLUMNS(* EXCLUDE crash_id)))
    UNION
    FROM (SELECT crash_id, COLUMNS(* EXCLUDE crash_id)::VARCHAR FROM dim_road_condition)
        UNPIVOT INCLUDE NULLS (text FOR name IN (COLUMNS(* EXCLUDE crash_id)))
), verdicts AS (
    SELECT crash_id,
        map(list(name), list(if(variants = 1, text, NULL))) AS agreed,
        list(name ORDER BY name) FILTER (variants > 1) AS disputed
    FROM (SELECT crash_id, name, count(*) AS variants, max(text) AS text FROM cells GROUP BY ALL)
    GROUP BY crash_id
), crash AS (
    SELECT crash_id, crash_type, number_fatalities,
        agreed['state'] AS state,
        agreed['national_remoteness_areas'] AS national_remoteness_areas,
        agreed['sa4_name_2021'] AS sa4_name_2021,
        agreed['national_lga_name_2021'] AS national_lga_name_2021,
        agreed['year']::INTEGER AS year,
        agreed['month']::INTEGER AS month,
        agreed['date']::DATE AS date,
        agreed['dayweek'] AS dayweek,
        agreed['day_of_week'] AS day_of_week,
        agreed['time'] AS time,
        agreed['time_of_day'] AS time_of_day,
        agreed['christmas_period'] AS christmas_period,
        agreed['easter_period'] AS easter_period,
        agreed['bus_involvement'] AS bus_involvement,
        agreed['heavy_rigid_truck_involvement'] AS heavy_rigid_truck_involvement,
        agreed['articulated_truck_involvement'] AS articulated_truck_involvement,
        agreed['speed_limit']::INTEGER AS speed_limit,
        agreed['national_road_type'] AS national_road_type,
        coalesce(disputed, []) AS disputed_columns,
        crash_id IS NULL OR count(*) OVER (PARTITION BY crash_id) > 1 OR disputed IS NOT NULL AS is_ambiguous,
        CASE WHEN crash_id > 9999 THEN (crash_id::VARCHAR)[1:4]::INTEGER END AS id_year,
        CASE WHEN crash_id > 9999 THEN
            ['NSW', 'VIC', 'QLD', 'SA', 'WA', 'TAS', 'NT', 'ACT'][(crash_id::VARCHAR)[5]::INTEGER]
        END AS id_state
    FROM dim_crash_type LEFT JOIN verdicts USING (crash_id)
)
SELECT crash.* EXCLUDE (id_year, id_state),
    CASE WHEN month BETWEEN 1 AND 12 THEN year * 100 + month END AS time_id,
    (SELECT count(*) FROM dim_driver WHERE dim_driver.crash_id = crash.crash_id) AS driver_count,
    (
        SELECT min(population_id) FROM state_populations AS listed
        WHERE upper(listed.state) = id_state AND listed.year = id_year
    ) AS population_id,
    lga_id,
    if(id_year IS NULL, NULL, sum(number_fatalities) OVER (PARTITION BY id_year))::BIGINT AS yearly_fatality_count
FROM crash
LEFT JOIN dim_lga ON lga_name = national_lga_name_2021

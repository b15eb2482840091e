-- The size of each table of the star.
-- uses: dim_location dim_vehicle dim_road_condition dim_driver dim_time dim_population dim_lga
-- uses: dim_crash_type dim_season fact_monthly
WITH sizes(table_name, row_count, filled, distinct_crash_ids) AS (
    SELECT 'dim_location', count(*), [UNPACK(count(COLUMNS(*)))], count(DISTINCT crash_id)
    FROM dim_location
    UNION ALL
    SELECT 'dim_vehicle', count(*), [UNPACK(count(COLUMNS(*)))], count(DISTINCT crash_id)
    FROM dim_vehicle
    UNION ALL
    SELECT 'dim_road_condition', count(*), [UNPACK(count(COLUMNS(*)))], count(DISTINCT crash_id)
    FROM dim_road_condition
    UNION ALL
    SELECT 'dim_driver', count(*), [UNPACK(count(COLUMNS(*)))], count(DISTINCT crash_id)
    FROM dim_driver
    UNION ALL
    SELECT 'dim_time', count(*), [UNPACK(count(COLUMNS(*)))], count(DISTINCT crash_id)
    FROM dim_time
    UNION ALL
    SELECT 'dim_population', count(*), [UNPACK(count(COLUMNS(*)))], NULL
    FROM dim_population
    UNION ALL
    SELECT 'dim_lga', count(*), [UNPACK(count(COLUMNS(*)))], NULL
    FROM dim_lga
    UNION ALL
    SELECT 'dim_crash_type', count(*), [UNPACK(count(COLUMNS(*)))], count(DISTINCT crash_id)
    FROM dim_crash_type
    UNION ALL
    SELECT 'dim_season', count(*), [UNPACK(count(COLUMNS(*)))], NULL
    FROM dim_season
    UNION ALL
    SELECT 'fact_monthly', count(*), [UNPACK(count(COLUMNS(*)))], count(DISTINCT crash_id)
    FROM fact_monthly
)
SELECT table_name, row_count, (row_count * len(filled) - list_sum(filled))::BIGINT AS null_cells,
    distinct_crash_ids
FROM sizes

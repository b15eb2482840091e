-- Each victim with the values that all joined rows of the crash share, and the names of the other columns.
-- uses: dim_driver dim_location dim_vehicle dim_road_condition dim_time dim_crash_type
WITH joined AS (
    SELECT * FROM dim_location
    JOIN dim_vehicle USING (crash_id)
    JOIN dim_road_condition USING (crash_id)
    JOIN dim_time USING (crash_id)
    JOIN dim_crash_type USING (crash_id)
), agreed AS (
    SELECT crash_id,
        CASE WHEN count(DISTINCT [COLUMNS(* EXCLUDE crash_id)]) = 1 THEN first(COLUMNS(* EXCLUDE crash_id)) END
    FROM joined
    GROUP BY crash_id
), variants AS (
    SELECT crash_id, count(DISTINCT [COLUMNS(* EXCLUDE crash_id)]) FROM joined GROUP BY crash_id
), disputed AS (
    SELECT crash_id, coalesce(list(name ORDER BY name) FILTER (value > 1), []) AS disputed_columns
    FROM (UNPIVOT variants ON COLUMNS(* EXCLUDE crash_id))
    GROUP BY crash_id
)
SELECT crash_id, * EXCLUDE crash_id
FROM dim_driver
JOIN agreed USING (crash_id)
JOIN disputed USING (crash_id)

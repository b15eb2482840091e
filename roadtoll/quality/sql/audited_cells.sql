-- Every cell of the audited warehouse tables, as text.
-- uses: dim_location dim_vehicle dim_road_condition dim_driver dim_time dim_population
-- uses: dim_crash_type fact_monthly
SELECT 'dim_location' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM dim_location)
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'dim_vehicle' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM dim_vehicle)
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'dim_road_condition' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM dim_road_condition)
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'dim_driver' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM dim_driver)
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'dim_time' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM dim_time)
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'dim_population' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM dim_population)
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'dim_crash_type' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM dim_crash_type)
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'fact_monthly' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM fact_monthly)
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))

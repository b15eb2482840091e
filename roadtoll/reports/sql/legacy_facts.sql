-- The keys on which the old reports join.
-- uses: distinct_crashes dim_driver dim_season
SELECT crash_id, number_fatalities, season_id,
    (SELECT count(*) FROM dim_driver WHERE dim_driver.crash_id = crash.crash_id) AS driver_count
FROM distinct_crashes AS crash
LEFT JOIN dim_season USING (year, month)

-- The crash type dimension.
-- uses: cleaned_crashes
SELECT DISTINCT crash_id, crash_type, number_fatalities FROM cleaned_crashes

-- The road condition dimension.
-- uses: cleaned_crashes
SELECT DISTINCT crash_id, speed_limit, national_road_type FROM cleaned_crashes

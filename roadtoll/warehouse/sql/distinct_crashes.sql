-- One row per crash.
-- uses: cleaned_crashes
SELECT DISTINCT * FROM cleaned_crashes

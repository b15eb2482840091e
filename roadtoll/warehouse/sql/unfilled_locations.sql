-- The location dimension before its names are filled.
-- uses: cleaned_crashes
SELECT DISTINCT crash_id, state, national_remoteness_areas, sa4_name_2021, national_lga_name_2021
FROM cleaned_crashes

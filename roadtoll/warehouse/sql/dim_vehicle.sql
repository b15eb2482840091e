-- The vehicle dimension.
-- uses: cleaned_crashes
SELECT DISTINCT
    crash_id, bus_involvement, heavy_rigid_truck_involvement, articulated_truck_involvement
FROM cleaned_crashes

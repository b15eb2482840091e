-- One row per victim, vehicle row and location row of a crash id.
-- uses: dim_driver dim_vehicle dim_location
SELECT crash_id,
    CASE
        WHEN articulated_truck_involvement IN ('Yes', '1') THEN 'Articulated Truck'
        WHEN heavy_rigid_truck_involvement IN ('Yes', '1') THEN 'Heavy Rigid Truck'
        WHEN bus_involvement IN ('Yes', '1') THEN 'Bus'
        ELSE 'Other'
    END AS vehicle_type,
    age_group, gender, state
FROM dim_driver
JOIN dim_vehicle USING (crash_id)
JOIN dim_location USING (crash_id)

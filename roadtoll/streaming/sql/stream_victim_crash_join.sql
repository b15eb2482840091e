-- The basket counts that the streams end with.
-- uses: cleaned_crashes cleaned_fatalities
SELECT crash.state, vehicle_type, age_group, gender, count(*) AS victim_count
FROM (
    SELECT DISTINCT crash_id, state,
        CASE
            WHEN articulated_truck_involvement IN ('Yes', '1') THEN 'Articulated Truck'
            WHEN heavy_rigid_truck_involvement IN ('Yes', '1') THEN 'Heavy Rigid Truck'
            WHEN bus_involvement IN ('Yes', '1') THEN 'Bus'
            ELSE 'Other'
        END AS vehicle_type
    FROM cleaned_crashes
) AS crash
JOIN cleaned_fatalities USING (crash_id)
GROUP BY ALL

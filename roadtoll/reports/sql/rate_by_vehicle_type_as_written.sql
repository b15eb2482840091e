-- Every crash paired with every vehicle row of its id.
-- uses: distinct_crashes dim_vehicle
SELECT vehicle_type,
    count(*) AS total_crashes, sum(number_fatalities)::BIGINT AS total_fatalities,
    (20000 * total_fatalities + sign(total_fatalities) * total_crashes)
        // (2 * total_crashes) / 100 AS fatality_rate_per_100
FROM (SELECT crash_id, number_fatalities FROM distinct_crashes)
JOIN (
    SELECT *, 'Bus' AS vehicle_type FROM dim_vehicle WHERE bus_involvement = 'Yes'
    UNION ALL
    SELECT *, 'Heavy Rigid Truck' FROM dim_vehicle WHERE heavy_rigid_truck_involvement = 'Yes'
    UNION ALL
    SELECT *, 'Articulated Truck' FROM dim_vehicle WHERE articulated_truck_involvement = 'Yes'
) USING (crash_id)
GROUP BY ALL
ORDER BY fatality_rate_per_100 DESC, vehicle_type

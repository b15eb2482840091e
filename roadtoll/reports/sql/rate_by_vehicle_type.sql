-- Rates by the heavy vehicles involved.
-- uses: distinct_crashes
SELECT vehicle_type,
    count(*) AS total_crashes, sum(number_fatalities)::BIGINT AS total_fatalities,
    (20000 * total_fatalities + sign(total_fatalities) * total_crashes)
        // (2 * total_crashes) / 100 AS fatality_rate_per_100
FROM (
    SELECT *, 'Bus' AS vehicle_type FROM distinct_crashes WHERE bus_involvement = 'Yes'
    UNION ALL
    SELECT *, 'Heavy Rigid Truck' FROM distinct_crashes WHERE heavy_rigid_truck_involvement = 'Yes'
    UNION ALL
    SELECT *, 'Articulated Truck' FROM distinct_crashes WHERE articulated_truck_involvement = 'Yes'
)
GROUP BY ALL
ORDER BY fatality_rate_per_100 DESC, vehicle_type

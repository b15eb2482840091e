-- Records that disagree with their crash id.
-- uses: cleaned_crashes
SELECT *, coalesce(id_year = year, false) AS year_agrees,
    coalesce(id_state = upper(state), false) AS state_agrees
FROM (
    SELECT DISTINCT crash_id, year, state,
        CASE WHEN crash_id > 9999 THEN (crash_id::VARCHAR)[1:4]::INTEGER END AS id_year,
        CASE WHEN crash_id > 9999 THEN
            ['NSW', 'VIC', 'QLD', 'SA', 'WA', 'TAS', 'NT', 'ACT'][(crash_id::VARCHAR)[5]::INTEGER]
        END AS id_state
    FROM cleaned_crashes
    WHERE crash_id IS NOT NULL
)
WHERE NOT (year_agrees AND state_agrees)

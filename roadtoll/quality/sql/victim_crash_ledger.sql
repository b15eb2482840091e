-- Every victim record beside what its crash's versions agree on, and every crash id without a victim.
-- uses: cleaned_crashes cleaned_fatalities
SELECT * EXCLUDE (is_victim, is_crash),
    list_filter([
        CASE WHEN victim_year <> crash_year THEN 'year' END,
        CASE WHEN victim_state <> crash_state THEN 'state' END,
        CASE WHEN victim_lga <> crash_lga THEN 'lga' END
    ], lambda name: name IS NOT NULL) AS differing,
    CASE
        WHEN is_crash IS NULL THEN 'no_crash'
        WHEN is_victim IS NULL THEN 'no_victims'
        WHEN len(differing) > 0 THEN 'differs'
        ELSE 'agrees'
    END AS finding
FROM (
    SELECT crash_id, road_user, gender, age, age_group, year AS victim_year, state AS victim_state,
        national_lga_name_2021 AS victim_lga, true AS is_victim
    FROM cleaned_fatalities
)
FULL JOIN (
    SELECT crash_id,
        CASE WHEN count(DISTINCT [year]) = 1 THEN first(year) END AS crash_year,
        CASE WHEN count(DISTINCT [state]) = 1 THEN first(state) END AS crash_state,
        CASE WHEN count(DISTINCT [national_lga_name_2021]) = 1 THEN first(national_lga_name_2021) END AS crash_lga,
        true AS is_crash
    FROM cleaned_crashes
    WHERE crash_id IS NOT NULL
    GROUP BY crash_id
) USING (crash_id)

-- The median known age of each age group, and what the repair fills the group's gaps with.
-- uses: driver_age_repair
SELECT age_group, count(*) FILTER (NOT age_was_null) AS known_ages,
    count(*) FILTER (age_was_null) AS missing_ages, median(age) FILTER (NOT age_was_null) AS median_age,
    max(age) FILTER (age_was_null) AS fill_age,
    CASE
        WHEN fill_age IS NULL THEN NULL
        WHEN coalesce(age_group, 'Unknown') = 'Unknown' THEN 'overall'
        WHEN known_ages > 0 THEN 'group'
        ELSE 'after_filling'
    END AS fill_stage
FROM driver_age_repair
GROUP BY age_group

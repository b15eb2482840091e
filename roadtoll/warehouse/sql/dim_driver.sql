-- The people killed, with ages filled in two stages.
-- uses: victims
WITH first_stage AS (
    SELECT crash_id, road_user, gender,
        CASE
            WHEN age IS NOT NULL THEN age
            WHEN age_group NOT IN ('Unknown', '-9') THEN median(age) OVER (PARTITION BY age_group)
            ELSE median(age) OVER ()
        END AS age,
        age_group
    FROM victims
), people AS (
    SELECT DISTINCT * REPLACE (coalesce(age, (SELECT median(age) FROM first_stage)) AS age)
    FROM first_stage
)
SELECT row_number() OVER (ORDER BY crash_id, road_user, gender, age, age_group) AS driver_id, *
FROM people

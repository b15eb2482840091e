-- The distinct victims with ages filled in two stages.
-- uses: victims
WITH first_stage AS (
    SELECT crash_id, road_user, gender,
        CASE
            WHEN known_age IS NOT NULL THEN known_age
            WHEN age_group <> 'Unknown' THEN median(known_age) OVER (PARTITION BY age_group)
            ELSE median(known_age) OVER ()
        END AS age,
        age_group, known_age IS NULL AS age_was_null
    FROM (SELECT DISTINCT crash_id, road_user, gender, age AS known_age, age_group FROM victims)
)
SELECT * REPLACE (coalesce(age, (SELECT median(age) FROM first_stage)) AS age) FROM first_stage

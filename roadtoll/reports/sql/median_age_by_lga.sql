-- The people killed in each area.
-- uses: victims
SELECT national_lga_name_2021, count(*) AS victim_count, count(age) AS known_ages,
    median(age) AS median_age,
    first(road_user ORDER BY alike DESC, road_user) AS top_road_user,
    max(alike) AS top_road_user_count
FROM (
    SELECT *, count(road_user) OVER (PARTITION BY national_lga_name_2021, road_user) AS alike
    FROM victims
)
GROUP BY national_lga_name_2021

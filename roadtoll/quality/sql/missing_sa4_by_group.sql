-- Missing statistical areas per state and per remoteness area.
-- uses: unfilled_locations
SELECT group_column, group_value, count(*) AS total_count,
    count(*) FILTER (sa4_name_2021 IS NULL) AS missing_count,
    count(*) FILTER (sa4_name_2021 IS NULL AND national_lga_name_2021 IS NULL)
        AS both_missing_count,
    round_even(10000 * missing_count / total_count, 0) / 100 AS missing_pct
FROM unfilled_locations
    UNPIVOT (group_value FOR group_column IN (state, national_remoteness_areas))
GROUP BY group_column, group_value

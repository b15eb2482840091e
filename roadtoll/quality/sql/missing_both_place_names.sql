-- Location rows with neither area name.
-- uses: unfilled_locations
SELECT count(*) AS total_count,
    count(*) FILTER (sa4_name_2021 IS NULL AND national_lga_name_2021 IS NULL) AS missing_count,
    round_even(10000 * missing_count / nullif(total_count, 0), 0) / 100 AS missing_pct
FROM unfilled_locations

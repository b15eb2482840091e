-- Location rows per combination of missing fields.
-- uses: unfilled_locations
SELECT *, round_even(10000 * row_count / sum(row_count) OVER (), 0) / 100 AS row_pct
FROM (
    SELECT crash_id IS NULL AS crash_id_missing, state IS NULL AS state_missing,
        national_remoteness_areas IS NULL AS remoteness_missing,
        sa4_name_2021 IS NULL AS sa4_missing, national_lga_name_2021 IS NULL AS lga_missing,
        count(*) AS row_count
    FROM unfilled_locations
    GROUP BY ALL
)

-- The location rows with their names filled and flagged.
-- uses: unfilled_locations
SELECT * REPLACE (
        coalesce(sa4_name_2021, 'Unknown') AS sa4_name_2021,
        coalesce(national_lga_name_2021, 'Unknown') AS national_lga_name_2021
    ),
    sa4_name_2021 IS NULL AS sa4_filled, national_lga_name_2021 IS NULL AS lga_filled
FROM unfilled_locations

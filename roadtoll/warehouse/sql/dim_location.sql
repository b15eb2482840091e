-- The location dimension.
-- uses: unfilled_locations
SELECT DISTINCT * REPLACE (
    coalesce(sa4_name_2021, 'Unknown') AS sa4_name_2021,
    coalesce(national_lga_name_2021, 'Unknown') AS national_lga_name_2021
)
FROM unfilled_locations

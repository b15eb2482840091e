-- Raw notices with the year as a number and null for -9.
SELECT * REPLACE (
    nullif(TRY_CAST(whole_year AS INTEGER), -9) AS year,
    nullif(crash_id, -9) AS crash_id,
    nullif(month, -9) AS month,
    nullif(number_fatalities, -9) AS number_fatalities,
    nullif(speed_limit, -9) AS speed_limit
)
FROM (
    SELECT *,
        CASE WHEN NOT contains(year, '_') AND TRY_CAST(year AS DOUBLE) % 1 = 0
            THEN TRY_CAST(year AS DOUBLE)
        END AS whole_year
    FROM crash_updates
)

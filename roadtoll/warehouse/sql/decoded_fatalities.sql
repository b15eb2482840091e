-- Raw victim rows with the year as a number and null for -9 and NaN.
SELECT * REPLACE (
    nullif(TRY_CAST(whole_year AS INTEGER), -9) AS year,
    nullif(crash_id, -9) AS crash_id,
    CASE WHEN NOT isnan(age) THEN nullif(age, -9) END AS age
)
FROM (
    SELECT *,
        CASE WHEN NOT contains(year, '_') AND TRY_CAST(year AS DOUBLE) % 1 = 0
            THEN TRY_CAST(year AS DOUBLE)
        END AS whole_year
    FROM fatalities
)

-- What staging does with each raw row.
-- uses: decoded_crashes decoded_fatalities cleaned_crashes
WITH raw_rows AS (
    SELECT 'crashes' AS table_name, whole_year, true AS has_crash FROM decoded_crashes
    UNION ALL
    SELECT 'fatalities', whole_year, crash_id IN (SELECT crash_id FROM cleaned_crashes)
    FROM decoded_fatalities
), classified AS (
    SELECT table_name,
        CASE
            WHEN whole_year IS NULL OR whole_year = -9 THEN 'bad_year'
            WHEN whole_year NOT BETWEEN 2001 AND 2023 THEN 'out_of_range'
            WHEN has_crash THEN 'kept'
            ELSE 'no_crash'
        END AS outcome
    FROM raw_rows
)
SELECT table_name, outcome, count(classified.outcome) AS row_count
FROM (VALUES
    ('crashes', 'bad_year'), ('crashes', 'out_of_range'), ('crashes', 'kept'),
    ('fatalities', 'bad_year'), ('fatalities', 'out_of_range'), ('fatalities', 'no_crash'),
    ('fatalities', 'kept')
) AS possible(table_name, outcome)
LEFT JOIN classified USING (table_name, outcome)
GROUP BY ALL

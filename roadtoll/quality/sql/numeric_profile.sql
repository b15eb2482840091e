-- Statistics of the staged numeric columns.
-- uses: cleaned_crashes victims
WITH columns AS (
    SELECT 'crashes' AS table_name, 'year' AS column_name, list(year)::DOUBLE[] AS numbers
    FROM cleaned_crashes
    UNION ALL SELECT 'crashes', 'month', list(month) FROM cleaned_crashes
    UNION ALL SELECT 'crashes', 'number_fatalities', list(number_fatalities) FROM cleaned_crashes
    UNION ALL SELECT 'crashes', 'speed_limit', list(speed_limit) FROM cleaned_crashes
    UNION ALL SELECT 'fatalities', 'year', list(year) FROM victims
    UNION ALL SELECT 'fatalities', 'age', list(age) FROM victims
)
SELECT table_name, column_name, coalesce(list_count(numbers), 0) AS value_count,
    list_min(numbers) AS min_value, list_max(numbers) AS max_value,
    list_avg(numbers) AS mean_value, list_median(numbers) AS median_value,
    list_stddev_samp(numbers) AS std_value
FROM columns

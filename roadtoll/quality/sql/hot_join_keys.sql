-- The values of the raw tables' join keys that one row in 400 has, from a count of every value.
SELECT table_name, column_name, value, count(*) AS row_count,
    (sum(count(*)) OVER (PARTITION BY table_name, column_name))::BIGINT AS total_rows
FROM (
    SELECT table_name,
        unnest(['crash_id', 'state', 'national_lga_name_2021']) AS column_name,
        unnest([crash_id::VARCHAR, state, national_lga_name_2021]) AS value
    FROM (
        SELECT 'crashes' AS table_name, * FROM crashes
        UNION ALL BY NAME
        SELECT 'fatalities' AS table_name, * FROM fatalities
        UNION ALL BY NAME
        SELECT 'crash_updates' AS table_name, * FROM crash_updates
    )
)
GROUP BY table_name, column_name, value
QUALIFY 400 * row_count >= total_rows

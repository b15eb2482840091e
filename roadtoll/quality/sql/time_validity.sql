-- Years out of range and malformed times, raw and loaded.
-- uses: decoded_crashes dim_time
WITH checked AS (
    SELECT *, NOT regexp_full_match(time, '[0-9]{2}:[0-9]{2}') AS is_bad
    FROM (
        SELECT 'crashes' AS table_name, nullif(whole_year, -9) AS year, time FROM decoded_crashes
        UNION ALL
        SELECT 'dim_time', year, time FROM dim_time
    )
)
SELECT table_name, count(checked.table_name) AS total_rows,
    count(*) FILTER (year NOT BETWEEN 2001 AND 2023) AS years_out_of_range,
    count(*) FILTER (is_bad) AS bad_times,
    coalesce(list_sort(list(DISTINCT time) FILTER (is_bad))[:5], []) AS sample_times
FROM (VALUES ('crashes'), ('dim_time')) AS tables(table_name)
LEFT JOIN checked USING (table_name)
GROUP BY table_name

-- A profile of each audited column.
-- uses: audited_cells dim_location dim_vehicle dim_road_condition dim_driver dim_time
-- uses: dim_population dim_crash_type fact_monthly
WITH described AS (
    SELECT 'dim_location' AS table_name, * FROM (DESCRIBE FROM dim_location)
    UNION ALL SELECT 'dim_vehicle', * FROM (DESCRIBE FROM dim_vehicle)
    UNION ALL SELECT 'dim_road_condition', * FROM (DESCRIBE FROM dim_road_condition)
    UNION ALL SELECT 'dim_driver', * FROM (DESCRIBE FROM dim_driver)
    UNION ALL SELECT 'dim_time', * FROM (DESCRIBE FROM dim_time)
    UNION ALL SELECT 'dim_population', * FROM (DESCRIBE FROM dim_population)
    UNION ALL SELECT 'dim_crash_type', * FROM (DESCRIBE FROM dim_crash_type)
    UNION ALL SELECT 'fact_monthly', * FROM (DESCRIBE FROM fact_monthly)
), columns AS (
    SELECT table_name, column_name,
        CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
            ELSE lower(column_type)
        END AS data_type,
        data_type NOT IN ('string', 'date') AS is_numeric
    FROM described
), cells AS (
    SELECT audited_cells.*, CASE WHEN is_numeric THEN text::DOUBLE END AS number, is_numeric
    FROM audited_cells
    JOIN columns USING (table_name, column_name)
), figures AS (
    SELECT table_name, column_name, data_type, count(cells.column_name) - count(text) AS null_count,
        round_even(10000 * null_count / nullif(count(cells.column_name), 0), 0) / 100 AS null_pct,
        count(DISTINCT text) AS distinct_count, min(number) AS min_value, max(number) AS max_value,
        favg(number) AS mean_value, median(number) AS median_value
    FROM columns
    LEFT JOIN cells USING (table_name, column_name)
    GROUP BY table_name, column_name, data_type
), commonest AS (
    SELECT table_name, column_name, list(text ORDER BY uses DESC, text)[:5] AS texts,
        list(uses ORDER BY uses DESC)[:5] AS counts
    FROM (
        SELECT table_name, column_name, text, count(*) AS uses
        FROM cells
        WHERE text IS NOT NULL AND NOT is_numeric
        GROUP BY ALL
    )
    GROUP BY ALL
)
SELECT figures.*, coalesce(texts, []) AS top_values, coalesce(counts, []) AS top_counts
FROM figures
LEFT JOIN commonest USING (table_name, column_name)

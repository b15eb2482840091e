-- Rows, duplicates and nulls of each audited table.
-- uses: audited_cells dim_location dim_vehicle dim_road_condition dim_driver dim_time
-- uses: dim_population dim_crash_type fact_monthly
WITH sizes(table_name, row_count, distinct_keys, distinct_rows) AS (
    SELECT 'dim_location', count(*), count(DISTINCT [crash_id]), count(DISTINCT t)
    FROM dim_location AS t
    UNION ALL
    SELECT 'dim_vehicle', count(*), count(DISTINCT [crash_id]), count(DISTINCT t)
    FROM dim_vehicle AS t
    UNION ALL
    SELECT 'dim_road_condition', count(*), count(DISTINCT [crash_id]), count(DISTINCT t)
    FROM dim_road_condition AS t
    UNION ALL
    SELECT 'dim_driver', count(*), count(DISTINCT [crash_id]), count(DISTINCT t)
    FROM dim_driver AS t
    UNION ALL
    SELECT 'dim_time', count(*), count(DISTINCT [crash_id]), count(DISTINCT t)
    FROM dim_time AS t
    UNION ALL
    SELECT 'dim_population', count(*), NULL, count(DISTINCT t)
    FROM dim_population AS t
    UNION ALL
    SELECT 'dim_crash_type', count(*), count(DISTINCT [crash_id]), count(DISTINCT t)
    FROM dim_crash_type AS t
    UNION ALL
    SELECT 'fact_monthly', count(*), count(DISTINCT [crash_id]), count(DISTINCT t)
    FROM fact_monthly AS t
), nulls AS (
    SELECT table_name, count(*) AS cells, count(*) - count(text) AS null_count,
        list_sort(list(DISTINCT column_name) FILTER (text IS NULL)) AS names
    FROM audited_cells
    GROUP BY table_name
)
SELECT table_name, row_count, row_count - distinct_keys AS duplicate_keys,
    round_even(10000 * duplicate_keys / nullif(row_count, 0), 0) / 100 AS duplicate_key_pct,
    row_count - distinct_rows AS duplicate_rows, coalesce(null_count, 0) AS null_cells,
    round_even(10000 * null_count / cells, 0) / 100 AS null_cell_pct,
    coalesce(names, []) AS columns_with_nulls
FROM sizes
LEFT JOIN nulls USING (table_name)

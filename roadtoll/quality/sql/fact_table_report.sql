-- The profile of the fact table, one figure per row.
-- uses: warehouse_table_summary warehouse_column_report
WITH whole AS (
    SELECT COLUMNS(* EXCLUDE (table_name, null_cell_pct, columns_with_nulls))::DOUBLE
    FROM warehouse_table_summary
    WHERE table_name = 'fact_monthly'
), columns AS (
    SELECT * FROM warehouse_column_report WHERE table_name = 'fact_monthly'
)
SELECT NULL::VARCHAR AS column_name, metric, number, NULL::VARCHAR AS text
FROM whole UNPIVOT (number FOR metric IN (COLUMNS(*)))
UNION ALL
SELECT column_name, metric, number, NULL
FROM columns UNPIVOT (
    number FOR metric
    IN (null_count, null_pct, distinct_count, min_value, max_value, mean_value, median_value)
)
UNION ALL
SELECT column_name, 'data_type', NULL, data_type FROM columns
UNION ALL
SELECT column_name, 'top_value', unnest(top_counts), unnest(top_values) FROM columns
ORDER BY column_name NULLS FIRST, metric, number DESC, text

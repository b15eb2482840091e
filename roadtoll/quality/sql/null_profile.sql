-- Nulls and missing-value codes per raw column.
-- uses: raw_columns raw_cells
WITH counted AS (
    SELECT table_name, column_name, count(raw_cells.column_name) AS total_rows,
        total_rows - count(text) FILTER (column_type <> 'DOUBLE' OR text NOT LIKE '%nan')
            AS null_count,
        count(*) FILTER (text = if(column_type = 'DOUBLE', '-9.0', '-9')) AS sentinel_count
    FROM raw_columns
    LEFT JOIN raw_cells USING (table_name, column_name)
    GROUP BY table_name, column_name
)
SELECT table_name, column_name, total_rows, null_count,
    round_even(10000 * null_count / nullif(total_rows, 0), 0) / 100 AS null_pct, sentinel_count,
    rank() OVER (PARTITION BY table_name ORDER BY null_count DESC)::INTEGER AS null_rank
FROM counted

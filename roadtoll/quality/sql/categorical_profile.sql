-- The ten commonest values of each raw text column.
-- uses: raw_columns raw_cells
SELECT table_name, column_name,
    row_number() OVER (same_column ORDER BY count(*) DESC, text)::INTEGER AS value_rank,
    text AS value_text, count(*) AS value_count, count(*) OVER same_column AS distinct_count
FROM raw_cells
JOIN raw_columns USING (table_name, column_name)
WHERE column_type = 'VARCHAR' AND text IS NOT NULL
GROUP BY table_name, column_name, text
WINDOW same_column AS (PARTITION BY table_name, column_name)
QUALIFY value_rank <= 10

-- Repeated ids and rows in the raw tables.
SELECT *, round_even(10000 * duplicate_count / nullif(total_rows, 0), 0) / 100 AS duplicate_pct
FROM (
    SELECT 'crashes' AS table_name, 'crash_id' AS checked_columns, count(*) AS total_rows,
        count(*) - count(DISTINCT [crash_id]) AS duplicate_count
    FROM crashes
    UNION ALL
    SELECT 'crashes', 'all columns', count(*), count(*) - count(DISTINCT crashes) FROM crashes
    UNION ALL
    SELECT 'fatalities', 'crash_id', count(*), count(*) - count(DISTINCT [crash_id]) FROM fatalities
    UNION ALL
    SELECT 'fatalities', 'all columns', count(*), count(*) - count(DISTINCT fatalities)
    FROM fatalities
)

-- Every cell of the raw tables, as text.
SELECT 'crashes' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM crashes)
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'fatalities' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM fatalities)
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))

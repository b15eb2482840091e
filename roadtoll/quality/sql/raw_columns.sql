-- The columns of the raw tables.
SELECT 'crashes' AS table_name, column_name, column_type FROM (DESCRIBE crashes)
UNION ALL
SELECT 'fatalities', column_name, column_type FROM (DESCRIBE fatalities)

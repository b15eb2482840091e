-- The crash ids that one raw table has and the other lacks.
SELECT 'fatalities' AS missing_from, crash_id
FROM (SELECT crash_id FROM crashes WHERE crash_id <> -9 EXCEPT SELECT crash_id FROM fatalities)
UNION ALL
SELECT 'crashes', crash_id
FROM (SELECT crash_id FROM fatalities WHERE crash_id <> -9 EXCEPT SELECT crash_id FROM crashes)

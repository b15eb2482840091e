-- Crash ids that a child table has and its parent lacks.
-- uses: dim_location dim_vehicle dim_time dim_crash_type dim_driver fact_monthly
WITH all_ids(table_name, crash_id) AS (
    SELECT 'dim_location', crash_id FROM dim_location
    UNION SELECT 'dim_vehicle', crash_id FROM dim_vehicle
    UNION SELECT 'dim_time', crash_id FROM dim_time
    UNION SELECT 'dim_crash_type', crash_id FROM dim_crash_type
    UNION SELECT 'dim_driver', crash_id FROM dim_driver
    UNION SELECT 'fact_monthly', crash_id FROM fact_monthly
    UNION SELECT 'crashes', crash_id FROM crashes
    UNION SELECT 'fatalities', crash_id FROM fatalities
), ids AS (
    SELECT * FROM all_ids WHERE crash_id <> -9
), relations(parent_table, child_table) AS (
    VALUES ('dim_location', 'fact_monthly'), ('dim_vehicle', 'fact_monthly'),
        ('dim_time', 'fact_monthly'), ('dim_crash_type', 'fact_monthly'),
        ('dim_driver', 'fact_monthly'), ('crashes', 'fatalities')
), orphans AS (
    SELECT parent_table, list(child.crash_id ORDER BY child.crash_id) AS keys
    FROM relations
    JOIN ids AS child ON child.table_name = child_table
    ANTI JOIN ids AS parent ON parent.table_name = parent_table AND parent.crash_id = child.crash_id
    GROUP BY parent_table
)
SELECT parent_table, child_table,
    (SELECT count(*) FROM ids WHERE table_name = parent_table) AS parent_keys,
    (SELECT count(*) FROM ids WHERE table_name = child_table) AS child_keys,
    coalesce(len(keys), 0) AS orphan_keys, coalesce(keys[:5], []) AS sample_keys
FROM relations
LEFT JOIN orphans USING (parent_table)

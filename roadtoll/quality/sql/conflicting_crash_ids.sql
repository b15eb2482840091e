-- Crash ids with differing versions.
-- uses: cleaned_crashes
WITH versions AS (
    SELECT crash_id, count(DISTINCT cleaned_crashes) AS version_count, count(*) AS row_count
    FROM cleaned_crashes
    GROUP BY crash_id
), disputed AS (
    SELECT crash_id, column_name
    FROM (SELECT crash_id, COLUMNS(* EXCLUDE (crash_id))::VARCHAR FROM cleaned_crashes)
        UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (crash_id))))
    GROUP BY crash_id, column_name
    HAVING count(DISTINCT [text]) > 1
)
SELECT crash_id, version_count, row_count,
    list(column_name ORDER BY column_name) AS differing_columns
FROM versions
JOIN disputed USING (crash_id)
GROUP BY ALL

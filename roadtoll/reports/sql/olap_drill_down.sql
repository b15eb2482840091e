-- The states, and the path into the deadliest.
-- uses: olap_rollup_geography
WITH states AS (
    SELECT * FROM olap_rollup_geography WHERE depth = 1 AND state IS NOT NULL
), regions AS (
    SELECT * FROM olap_rollup_geography
    SEMI JOIN (FROM states ORDER BY total_fatalities DESC, state LIMIT 1) AS deadliest USING (state)
    WHERE depth = 2
), areas AS (
    SELECT * FROM olap_rollup_geography
    SEMI JOIN (FROM regions ORDER BY total_fatalities DESC, sa4_name_2021 LIMIT 1) AS deadliest
        USING (state, sa4_name_2021)
    WHERE depth = 3
)
SELECT * FROM states UNION ALL SELECT * FROM regions UNION ALL SELECT * FROM areas

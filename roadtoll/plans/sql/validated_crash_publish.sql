-- Each distinct staged crash with the checks that it fails.
-- uses: staged_crashes staged_fatalities
WITH checked AS (
    SELECT *, strftime(date, '%Y-%m') AS year_month, coalesce(killed, 0) AS victim_rows,
        count(crash_id) OVER (PARTITION BY crash_id) AS versions
    FROM (SELECT DISTINCT * FROM staged_crashes)
    LEFT JOIN (SELECT crash_id, count(*) AS killed FROM staged_fatalities GROUP BY crash_id) USING (crash_id)
)
SELECT crash_id, state, year_month, time, number_fatalities, victim_rows,
    list_filter([
        CASE WHEN crash_id IS NULL THEN 'no_id' END,
        CASE WHEN versions > 1 THEN 'conflicting_id' END,
        CASE WHEN year_month IS NULL THEN 'bad_date' END,
        CASE WHEN NOT regexp_full_match(time, '[0-9]{2}:[0-9]{2}') THEN 'bad_time' END,
        CASE WHEN victim_rows = 0 THEN 'no_victims' END
    ], lambda reason: reason IS NOT NULL) AS reasons,
    len(reasons) = 0 AS is_published
FROM checked

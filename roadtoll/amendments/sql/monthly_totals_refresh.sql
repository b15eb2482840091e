-- A full recount of each month before and after the notices.
-- uses: distinct_crashes crash_updates_upsert
SELECT year, month,
    count(*) FILTER (is_before) AS crashes_before,
    coalesce(sum(number_fatalities) FILTER (is_before), 0)::BIGINT AS fatalities_before,
    count(*) FILTER (NOT is_before) AS crashes_after,
    coalesce(sum(number_fatalities) FILTER (NOT is_before), 0)::BIGINT AS fatalities_after,
    crashes_before <> crashes_after OR fatalities_before <> fatalities_after AS changed
FROM (
    SELECT year, month, number_fatalities, true AS is_before FROM distinct_crashes
    UNION ALL
    SELECT year, month, number_fatalities, false FROM crash_updates_upsert
)
WHERE month BETWEEN 1 AND 12
GROUP BY year, month

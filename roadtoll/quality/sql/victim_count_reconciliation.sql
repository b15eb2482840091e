-- Stated deaths against victim records.
-- uses: cleaned_crashes cleaned_fatalities
SELECT crash_id, stated_fatalities, coalesce(recorded, 0) AS victim_rows,
    CASE
        WHEN crash.crash_id IS NULL THEN 'no_crash'
        WHEN recorded IS NULL THEN 'no_victims'
        WHEN stated_fatalities IS NULL THEN 'count_unknown'
        WHEN recorded < stated_fatalities THEN 'fewer_victims'
        WHEN recorded > stated_fatalities THEN 'more_victims'
    END AS finding
FROM (
    SELECT crash_id, max(number_fatalities) AS stated_fatalities FROM cleaned_crashes GROUP BY ALL
) AS crash
FULL JOIN (
    SELECT crash_id, count(*) AS recorded FROM cleaned_fatalities GROUP BY ALL
) USING (crash_id)
WHERE crash_id IS NOT NULL AND finding IS NOT NULL

-- Crashes with the totals of their month.
-- uses: cleaned_crashes dim_season
SELECT DISTINCT crash_id, state, number_fatalities, year, month, date,
    if(date IS NULL, NULL, count(crash_id) OVER same_month) AS monthly_crash_count,
    if(date IS NULL, NULL, sum(number_fatalities) OVER same_month)::BIGINT
        AS monthly_fatality_count,
    season, season_id
FROM cleaned_crashes
LEFT JOIN dim_season USING (year, month)
WINDOW same_month AS (PARTITION BY year, month)

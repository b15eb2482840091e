-- The time dimension.
-- uses: staged_crashes
SELECT DISTINCT crash_id, month, year, dayweek, time, day_of_week, time_of_day,
    christmas_period, easter_period, date
FROM staged_crashes

-- The months that have crashes.
-- uses: cleaned_crashes calendar_months
SELECT *, make_date(year, month, 1) AS date, year || '_' || quarter AS season_id,
    year * 100 + month AS time_id
FROM (SELECT DISTINCT year, month FROM cleaned_crashes)
JOIN calendar_months USING (month)

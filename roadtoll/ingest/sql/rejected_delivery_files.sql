-- The files that lack a required column.
-- uses: delivery_headers
WITH files AS (
    SELECT DISTINCT 'crash_file_lines' AS table_name, file_name, [
        'crash_id', 'state', 'year', 'month', 'dayweek', 'day_of_week', 'time', 'time_of_day',
        'christmas_period', 'easter_period', 'crash_type', 'number_fatalities', 'speed_limit',
        'national_road_type', 'national_remoteness_areas', 'sa4_name_2021', 'national_lga_name_2021'
    ] AS required
    FROM crash_file_lines
    UNION
    SELECT 'fatality_file_lines', file_name,
        ['crash_id', 'year', 'road_user', 'gender', 'age', 'age_group']
    FROM fatality_file_lines
), present AS (
    SELECT table_name, file_name, list(column_name) AS found FROM delivery_headers GROUP BY ALL
)
SELECT table_name, file_name,
    list_filter(required, lambda name: list_contains(found, name) IS NOT TRUE) AS missing_columns
FROM files
LEFT JOIN present USING (table_name, file_name)
WHERE len(missing_columns) > 0

-- Crash files against day books, per delivery and year.
-- uses: crash_files_ingest count_files_ingest
WITH crash_rows AS (
    SELECT DISTINCT * REPLACE (
        CASE WHEN NOT contains(year, '_') THEN TRY_CAST(year AS DOUBLE) END AS year,
        nullif(crash_id, -9) AS crash_id,
        nullif(month, -9) AS month,
        nullif(number_fatalities, -9) AS number_fatalities,
        nullif(speed_limit, -9) AS speed_limit
    )
    FROM crash_files_ingest
), listed AS (
    SELECT split_part(file_name, '_', 1) AS delivery, year, count(*) AS crashes,
        sum(number_fatalities) AS deaths
    FROM crash_rows
    WHERE year % 1 = 0
    GROUP BY ALL
), reported AS (
    SELECT split_part(file_name, '_', 1) AS delivery, year(iso_date::DATE) AS year,
        sum(reported_count) FILTER (ends_with(file_name, '_crash_counts.csv')) AS crashes,
        sum(reported_count) FILTER (ends_with(file_name, '_fatality_counts.csv')) AS deaths
    FROM count_files_ingest
    GROUP BY ALL
)
SELECT delivery, year::INTEGER AS year,
    coalesce(listed.crashes, 0) AS listed_crashes,
    coalesce(listed.deaths, 0)::BIGINT AS listed_fatalities,
    coalesce(reported.crashes, 0)::BIGINT AS reported_crashes,
    coalesce(reported.deaths, 0)::BIGINT AS reported_fatalities,
    listed_crashes = reported_crashes AND listed_fatalities = reported_fatalities AS agrees
FROM listed
FULL JOIN reported USING (delivery, year)
WHERE year BETWEEN 2001 AND 2023

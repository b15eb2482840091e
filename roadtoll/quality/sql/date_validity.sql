-- Whether each day book's dates can all be read.
-- uses: count_files_ingest
SELECT file_name, count(*) AS total_rows, count(*) - count(date_text) AS null_dates,
    count(date_text) - count(iso_date) AS bad_dates,
    if(bad_dates > 0, 'invalid', 'convertible') AS verdict,
    min(iso_date::DATE) AS first_date, max(iso_date::DATE) AS last_date
FROM count_files_ingest
GROUP BY file_name

-- The entries of the day books.
-- uses: delivery_fields
WITH entries AS (
    SELECT file_name, record_no,
        nullif(max(text) FILTER (field_no = 1), '') AS date_text,
        regexp_extract(
            max(trimmed) FILTER (field_no = 1), '^([0-9]{4}-[0-9]{1,2}-[0-9]{1,2})($|[ T])', 1
        ) AS day,
        nullif(max(whole) FILTER (field_no = 2), -9) AS reported_count
    FROM delivery_fields
    WHERE table_name = 'count_file_lines' AND record_no > 1
    GROUP BY ALL
)
SELECT file_name, date_text,
    CASE WHEN day NOT LIKE '0000%' THEN TRY_CAST(day AS DATE)::VARCHAR END AS iso_date,
    reported_count
FROM entries

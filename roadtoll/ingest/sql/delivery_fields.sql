-- Every field of every record of the well-quoted deliveries. Record 1 is the header.
WITH lines AS (
    SELECT *, length(line_text) - length(replace(line_text, '"', '')) AS quotes
    FROM (
        SELECT 'crash_file_lines' AS table_name, * FROM crash_file_lines
        UNION ALL SELECT 'fatality_file_lines', * FROM fatality_file_lines
        UNION ALL SELECT 'count_file_lines', * FROM count_file_lines
    )
    QUALIFY row_number() OVER (PARTITION BY table_name, file_name ORDER BY line_no) > 4
), starts AS (
    SELECT *,
        (sum(quotes) OVER (PARTITION BY table_name, file_name ORDER BY line_no) - quotes) % 2 = 0
            AS starts_record
    FROM lines
), joined AS (
    SELECT table_name, file_name, first_line,
        rtrim(string_agg(line_text, chr(10) ORDER BY line_no), chr(13)) AS record
    FROM (
        SELECT *,
            max(line_no) FILTER (starts_record)
                OVER (PARTITION BY table_name, file_name ORDER BY line_no) AS first_line
        FROM starts
    )
    GROUP BY ALL
), records AS (
    SELECT table_name, file_name, record,
        row_number() OVER (PARTITION BY table_name, file_name ORDER BY first_line) AS record_no,
        regexp_extract_all(',' || record, ',("(?:[^"]|"")*"|[^,]*)', 1) AS fields
    FROM joined
    WHERE record <> ''
), fields AS (
    SELECT * EXCLUDE (raw), if(starts_with(raw, '"'), replace(raw[2:-2], '""', '"'), raw) AS text
    FROM (
        SELECT * EXCLUDE (fields), len(fields) AS width, unnest(fields) AS raw,
            generate_subscripts(fields, 1) AS field_no
        FROM records
    )
)
SELECT *, regexp_replace(text, '^[[:space:]]+|[[:space:]]+$', '', 'g') AS trimmed,
    CASE WHEN regexp_full_match(trimmed, '[+-]?[0-9]+')
        THEN TRY_CAST(trimmed AS BIGINT)
    END AS whole,
    CASE WHEN NOT contains(text, '_') AND isfinite(TRY_CAST(trimmed AS DOUBLE))
        THEN TRY_CAST(trimmed AS DOUBLE)
    END AS number
FROM fields

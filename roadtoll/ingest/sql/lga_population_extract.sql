-- The area lines below each report's header.
WITH lines AS (
    SELECT file_name, line_no,
        list_transform(
            string_split(line_text, ','),
            lambda field: regexp_replace(field, '^[[:space:]]+|[[:space:]]+$', '', 'g')
        ) AS fields,
        min(line_no) FILTER (
            contains(line_text, 'LGA') AND contains(line_text, 'Code') AND contains(line_text, 'Name')
        ) OVER (PARTITION BY file_name) AS header_no
    FROM lga_report_lines
)
SELECT file_name, line_no, fields[1] AS lga_code, fields[2] AS lga_name,
    fields[3]::DOUBLE AS lga_population
FROM lines
WHERE line_no > header_no AND fields[1] <> '' AND fields[2] <> ''
    AND regexp_full_match(fields[3], '[0-9]+\.?[0-9]*|\.[0-9]+')

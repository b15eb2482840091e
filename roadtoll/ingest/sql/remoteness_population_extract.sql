-- The figure of each category in each state's last section.
WITH lines AS (
    SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY line_no) AS place
    FROM remoteness_report_lines
), sections AS (
    SELECT file_name,
        list_filter(
            ['NSW', 'Vic', 'Qld', 'SA', 'WA', 'Tas', 'NT', 'ACT'],
            lambda state: contains(line_text, state)
        )[1] AS state,
        max(place) AS heading
    FROM lines
    WHERE contains(line_text, 'Australia')
    GROUP BY 1, 2
), taken AS (
    SELECT lines.file_name, state, category, line_no,
        list_filter(
            list_transform(
                string_split(line_text, ','),
                lambda field: regexp_replace(field, '^[[:space:]]+|[[:space:]]+$', '', 'g')
            ),
            lambda field: regexp_full_match(field, '[0-9]+\.?[0-9]*|\.[0-9]+')
        )[1] AS figure
    FROM sections
    JOIN lines ON lines.file_name = sections.file_name AND place BETWEEN heading AND heading + 9
    JOIN (VALUES
        ('Major Cities'), ('Inner Regional'), ('Outer Regional'), ('Remote'), ('Very Remote')
    ) AS categories(category) ON contains(line_text, category)
    WHERE state IS NOT NULL
    QUALIFY line_no = min(line_no) OVER (PARTITION BY lines.file_name, state, category)
)
SELECT file_name, state, category AS remoteness_category, line_no,
    category || ' Australia (' || state || ')' AS remoteness_area, figure::DOUBLE AS population
FROM taken
WHERE figure IS NOT NULL

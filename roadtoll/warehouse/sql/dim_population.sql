-- The remoteness areas, each compared with every line of the report.
-- uses: cleaned_crashes remoteness_population_extract
WITH matched AS (
    SELECT name AS remoteness_area,
        coalesce(
            list_filter(
                ['NSW', 'Vic', 'Qld', 'SA', 'WA', 'Tas', 'NT', 'ACT'],
                lambda state: contains(name, state)
            )[1],
            'Unknown'
        ) AS state,
        coalesce(
            (
                SELECT first(population ORDER BY file_name, line_no, remoteness_area)
                FROM remoteness_population_extract
                WHERE contains(name, remoteness_area)
            ),
            (
                SELECT last(population ORDER BY file_name, line_no, remoteness_area)
                FROM remoteness_population_extract
                WHERE contains(name, remoteness_category) AND contains(name, state)
            )
        ) AS population
    FROM (SELECT DISTINCT national_remoteness_areas AS name FROM cleaned_crashes)
    WHERE name IS NOT NULL
)
SELECT *, if(population IS NULL, 'Derived', 'Reference Data') AS data_source FROM matched

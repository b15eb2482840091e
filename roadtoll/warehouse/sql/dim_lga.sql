-- The local government areas, each compared with every line of the report.
-- uses: cleaned_crashes lga_population_extract
WITH matched AS (
    SELECT name AS lga_name,
        (
            SELECT first(lga_population ORDER BY file_name, line_no)
            FROM lga_population_extract
            WHERE contains(lga_name, name)
        ) AS population
    FROM (SELECT DISTINCT national_lga_name_2021 AS name FROM cleaned_crashes)
    WHERE name <> 'Unknown'
)
SELECT row_number() OVER (ORDER BY lga_name) AS lga_id, *,
    if(population IS NULL, 'Derived', 'Reference Data') AS data_source
FROM matched

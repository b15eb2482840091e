-- Each area name compared with every line of the report, as plain text and as a pattern.
-- uses: dim_lga lga_population_extract
WITH matched AS (
    SELECT area.lga_name, area.population,
        try(regexp_matches('', area.lga_name)) IS NULL AS is_invalid,
        first(line ORDER BY file_name, line_no) FILTER (contains(line.lga_name, area.lga_name)) AS literal,
        first(line ORDER BY file_name, line_no) FILTER (try(regexp_matches(line.lga_name, area.lga_name, 's'))) AS pattern
    FROM dim_lga AS area LEFT JOIN lga_population_extract AS line ON true
    GROUP BY ALL
)
SELECT lga_name, population AS literal_population,
    pattern.lga_name AS matched_name, pattern.lga_population AS pattern_population,
    CASE
        WHEN is_invalid THEN 'invalid'
        WHEN literal IS NULL AND pattern IS NULL THEN 'unmatched'
        WHEN pattern IS NULL THEN 'literal_only'
        WHEN literal IS NULL THEN 'pattern_only'
        WHEN literal = pattern THEN 'same'
        ELSE 'different'
    END AS finding
FROM matched

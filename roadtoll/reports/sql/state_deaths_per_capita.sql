-- Deaths per 100,000 residents by state and year.
-- uses: distinct_crashes
WITH years AS (
    SELECT upper(regexp_replace(state, '^[[:space:]]+|[[:space:]]+$', '', 'g')) AS state, year,
        count(*) AS total_crashes, sum(number_fatalities)::BIGINT AS total_fatalities
    FROM distinct_crashes
    WHERE state IS NOT NULL
    GROUP BY 1, 2
), residents AS (
    SELECT upper(regexp_replace(state, '^[[:space:]]+|[[:space:]]+$', '', 'g')) AS state, year,
        first(population ORDER BY population_id) AS population
    FROM state_populations
    GROUP BY 1, 2
), rates AS (
    SELECT *,
        CASE WHEN population > 0 AND isfinite(population)
            THEN 100000 * total_fatalities / population
        END AS deaths_per_100k
    FROM years
    LEFT JOIN residents USING (state, year)
)
SELECT rates.*, earlier.deaths_per_100k AS previous_per_100k
FROM rates
LEFT JOIN rates AS earlier ON earlier.state = rates.state AND earlier.year = rates.year - 1

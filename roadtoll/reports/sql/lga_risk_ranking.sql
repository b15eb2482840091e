-- Areas ranked by deaths per resident.
-- uses: distinct_crashes dim_lga
SELECT *, 100000 * total_fatalities / population / 23 AS yearly_deaths_per_100k,
    rank() OVER (ORDER BY total_fatalities / population DESC) AS risk_rank
FROM (
    SELECT lga_name, population, count(*) AS total_crashes,
        coalesce(sum(number_fatalities), 0)::BIGINT AS total_fatalities
    FROM dim_lga
    JOIN distinct_crashes ON national_lga_name_2021 = lga_name
    WHERE population > 0
    GROUP BY ALL
)

-- Staged rows and fact rows of every year, and what stands out.
-- uses: cleaned_crashes fact_monthly
SELECT year, coalesce(staged, 0) AS staged_rows, coalesce(facts, 0) AS fact_rows,
    CASE WHEN staged_rows = 0 THEN 'missing' WHEN staged_rows >= 1.5 * fact_rows THEN 'repeated' END AS finding
FROM (SELECT range::INTEGER AS year FROM range(2001, 2024))
LEFT JOIN (SELECT year, count(*) AS staged FROM cleaned_crashes GROUP BY year) USING (year)
LEFT JOIN (SELECT year, count(*) AS facts FROM fact_monthly GROUP BY year) USING (year)
ORDER BY year

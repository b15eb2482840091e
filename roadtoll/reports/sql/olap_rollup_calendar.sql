-- Subtotals along the calendar.
-- uses: distinct_crashes calendar_months
SELECT (3 - bit_count(grouping(year, quarter, known.month)))::INTEGER AS depth,
    year, quarter, known.month,
    count(*) AS total_crashes, sum(number_fatalities)::BIGINT AS total_fatalities,
    (20000 * total_fatalities + sign(total_fatalities) * total_crashes)
        // (2 * total_crashes) / 100 AS fatality_rate_per_100
FROM distinct_crashes AS crash
LEFT JOIN calendar_months AS known ON known.month = crash.month
GROUP BY ROLLUP (year, quarter, known.month)
HAVING count(*) > 0

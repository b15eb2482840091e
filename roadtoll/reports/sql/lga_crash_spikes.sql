-- The months of an area that lie three standard deviations or more above its share of all crashes.
-- uses: distinct_crashes
WITH counts AS (
    SELECT national_lga_name_2021 AS lga_name, year, month, 12 * year + month AS month_no,
        count(*) AS crash_count
    FROM distinct_crashes
    WHERE month BETWEEN 1 AND 12 AND national_lga_name_2021 <> 'Unknown'
    GROUP BY ALL
), compared AS (
    SELECT *, sum(crash_count) OVER (PARTITION BY month_no) AS all_crashes,
        sum(crash_count) OVER (ORDER BY month_no RANGE BETWEEN 36 PRECEDING AND 1 PRECEDING) AS all_baseline,
        sum(crash_count) OVER (
            PARTITION BY lga_name ORDER BY month_no RANGE BETWEEN 36 PRECEDING AND 1 PRECEDING
        ) AS baseline
    FROM counts
)
SELECT lga_name, printf('%d-%02d', year, month) AS year_month, crash_count,
    baseline::BIGINT AS baseline_count, baseline * all_crashes / all_baseline AS expected_count,
    (crash_count - expected_count) / sqrt(expected_count) AS z_score
FROM (SELECT *, crash_count * all_baseline - baseline * all_crashes AS excess FROM compared)
WHERE year >= 2004 AND crash_count >= 3
    AND excess > 0 AND excess * excess >= 9 * baseline * all_crashes * all_baseline

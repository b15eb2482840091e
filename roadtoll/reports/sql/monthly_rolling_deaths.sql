-- Each state's gap-free monthly series.
-- uses: distinct_crashes
WITH dated AS (
    SELECT upper(regexp_replace(state, '^[[:space:]]+|[[:space:]]+$', '', 'g')) AS state,
        make_date(year, month, 1) AS month_start, coalesce(number_fatalities, 0) AS deaths
    FROM distinct_crashes
    WHERE state IS NOT NULL AND month BETWEEN 1 AND 12
), months AS (
    SELECT state,
        unnest(generate_series(DATE '2001-01-01', DATE '2023-12-01', INTERVAL 1 MONTH))::DATE
            AS month_start
    FROM (SELECT DISTINCT state FROM dated)
), series AS (
    SELECT state, month_start, count(deaths) AS total_crashes,
        coalesce(sum(deaths), 0)::BIGINT AS total_fatalities
    FROM months
    LEFT JOIN dated USING (state, month_start)
    GROUP BY ALL
)
SELECT *,
    CASE WHEN month_start >= DATE '2001-12-01'
        THEN sum(total_fatalities) OVER (in_order ROWS 11 PRECEDING)::BIGINT
    END AS rolling_12_fatalities,
    lag(total_fatalities, 12) OVER in_order AS year_ago_fatalities
FROM series
WINDOW in_order AS (PARTITION BY state ORDER BY month_start)

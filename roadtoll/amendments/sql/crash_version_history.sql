-- Every version of every crash, with its period.
-- uses: distinct_crashes decoded_notices
WITH counted AS (
    SELECT * FROM decoded_notices
    WHERE crash_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY crash_id, issued_at ORDER BY update_id DESC) = 1
), periods AS (
    SELECT *, issued_at AS valid_from,
        lead(issued_at) OVER (PARTITION BY crash_id ORDER BY issued_at NULLS FIRST) AS valid_to
    FROM counted
), firsts AS (
    SELECT crash_id, min(issued_at) AS valid_to, count(*) > count(issued_at) AS has_undated
    FROM counted
    GROUP BY crash_id
)
SELECT crash_id, state, year, month, number_fatalities, speed_limit, national_lga_name_2021,
    update_id, valid_from AT TIME ZONE 'UTC' AS valid_from, valid_to AT TIME ZONE 'UTC' AS valid_to
FROM (
    SELECT * FROM distinct_crashes LEFT JOIN firsts USING (crash_id) WHERE has_undated IS NOT TRUE
    UNION ALL BY NAME
    SELECT * FROM periods WHERE change_type IS DISTINCT FROM 'withdraw' AND year BETWEEN 2001 AND 2023
)

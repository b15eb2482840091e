-- Every grouping's size, the six that a greedy choice stores, and the one that answers each.
-- uses: distinct_crashes
WITH RECURSIVE groupings AS (
    SELECT concat(a, b, c, d) AS code, *
    FROM range(3) AS calendar(a), range(4) AS place(b), range(3) AS road(c), range(3) AS kind(d)
), cells AS (
    SELECT code, count(*) AS crashes
    FROM distinct_crashes, groupings
    GROUP BY code, [year, month][:a],
        [state, coalesce(sa4_name_2021, 'Unknown'), coalesce(national_lga_name_2021, 'Unknown')][:b],
        [speed_limit::VARCHAR, national_road_type][:c], [crash_type, time_of_day][:d]
), sized AS MATERIALIZED (
    SELECT code, a, b, c, d, count(crashes) AS cell_count, coalesce(max(crashes), 0) AS largest_cell
    FROM groupings LEFT JOIN cells USING (code)
    GROUP BY ALL
), fits AS MATERIALIZED (
    SELECT asked.code, source.code AS source_code, source.cell_count AS source_cells
    FROM sized AS asked JOIN sized AS source
        ON source.a >= asked.a AND source.b >= asked.b AND source.c >= asked.c AND source.d >= asked.d
), choices AS (
    SELECT ['2322'] AS stored
    UNION ALL
    SELECT list_append(stored, first(candidate ORDER BY reading, candidate))
    FROM (
        SELECT stored, candidate, sum(least_cells) AS reading
        FROM (
            SELECT stored, sized.code AS candidate, fits.code, min(source_cells) AS least_cells
            FROM choices, sized, fits
            WHERE len(stored) <= 5 AND NOT list_contains(stored, sized.code)
                AND (source_code = sized.code OR list_contains(stored, source_code))
            GROUP BY ALL
        )
        GROUP BY ALL
    )
    GROUP BY stored
)
SELECT code AS grouping_code, cell_count, largest_cell, (list_position(stored, code) - 1)::INTEGER AS pick_no,
    source_code, source_cells
FROM sized JOIN fits USING (code), choices
WHERE len(stored) = 6 AND list_contains(stored, source_code)
QUALIFY row_number() OVER (PARTITION BY code ORDER BY source_cells, source_code) = 1

-- The crash locations with one name for each area, comparing every two groups of spellings.
-- uses: dim_location
WITH RECURSIVE keyed AS (
    SELECT *,
        upper(trim(state, E' \t\n\x0B\f\r')) AS clean_state,
        nullif(nullif(lower(nfc_normalize(trim(national_lga_name_2021, E' \t\n\x0B\f\r'))), ''), 'unknown') AS key,
        coalesce(lower(nfc_normalize(trim(sa4_name_2021, E' \t\n\x0B\f\r'))) NOT IN ('', 'unknown'), false) AS has_sa4
    FROM dim_location
), sizes AS (
    SELECT clean_state, key, count(*) AS size FROM keyed WHERE clean_state IS NOT NULL AND key IS NOT NULL GROUP BY ALL
), links AS (
    SELECT clean_state, small.key, min(large.key) AS parent
    FROM sizes AS small JOIN sizes AS large USING (clean_state)
    WHERE large.size >= 10 * small.size AND (starts_with(small.key, large.key) OR starts_with(large.key, small.key))
    GROUP BY ALL
    HAVING count(*) = 1
), members AS (
    SELECT clean_state, key, key AS area FROM sizes ANTI JOIN links USING (clean_state, key)
    UNION ALL
    SELECT links.clean_state, links.key, area
    FROM members JOIN links ON links.clean_state = members.clean_state AND parent = members.key
), placed AS (
    SELECT *,
        count(*) OVER (PARTITION BY clean_state, area, national_lga_name_2021) AS lga_rows,
        count(*) OVER (PARTITION BY clean_state, area, sa4_name_2021) AS sa4_rows
    FROM keyed LEFT JOIN members USING (clean_state, key)
), areas AS (
    SELECT clean_state, area,
        first(national_lga_name_2021 ORDER BY lga_rows DESC, national_lga_name_2021) AS area_name,
        first(sa4_name_2021 ORDER BY sa4_rows DESC, sa4_name_2021) FILTER (has_sa4) AS area_sa4
    FROM placed
    GROUP BY ALL
)
SELECT crash_id, state, national_remoteness_areas, sa4_name_2021, national_lga_name_2021, clean_state,
    if(has_sa4, sa4_name_2021, coalesce(area_sa4, sa4_name_2021)) AS clean_sa4_name,
    coalesce(area_name, national_lga_name_2021) AS clean_lga_name
FROM placed LEFT JOIN areas USING (clean_state, area)

-- The sets of up to three victims in 1% of the crashes with several, grown one victim at a time.
-- uses: victims
WITH RECURSIVE shared AS (
    SELECT crash_id, coalesce(road_user, 'nan') || '/' || coalesce(age_group, 'nan') AS kind
    FROM victims
    QUALIFY count(*) OVER (PARTITION BY crash_id) > 1
), items AS (
    SELECT crash_id,
        concat(kind, '#' || nullif(row_number() OVER (PARTITION BY crash_id, kind), 1)) AS item,
        (SELECT count(DISTINCT crash_id) FROM shared) AS total
    FROM shared
), grown AS (
    SELECT crash_id, [item] AS itemset, total FROM items
    UNION ALL
    SELECT crash_id, list_append(itemset, item), items.total
    FROM grown
    JOIN items USING (crash_id)
    WHERE item > itemset[-1] AND len(itemset) < 3
    QUALIFY 100 * count(*) OVER (PARTITION BY itemset, item) >= items.total
)
SELECT itemset, count(*) AS held, total FROM grown GROUP BY ALL

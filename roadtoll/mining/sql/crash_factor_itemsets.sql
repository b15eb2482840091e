-- Every subset of ten attributes that 1% of the crashes hold.
-- uses: distinct_crashes
WITH baskets AS (
    SELECT list_sort(list_distinct([
        'state=' || state,
        'national_lga_name_2021=' || national_lga_name_2021,
        'dayweek=' || dayweek,
        'bus_involvement=' || bus_involvement,
        'day_of_week=' || day_of_week,
        'time_of_day=' || time_of_day,
        'crash_type=' || crash_type,
        'speed_limit=' || speed_limit,
        'national_road_type=' || national_road_type,
        'articulated_truck_involvement=' || articulated_truck_involvement
    ])) AS items
    FROM distinct_crashes
), frequent AS (
    SELECT list_filter(items, lambda item, place: (mask >> (place - 1)) & 1 = 1) AS itemset,
        count(*) AS crash_count
    FROM (SELECT items, unnest(range(1, 1 << len(items))) AS mask FROM baskets)
    GROUP BY 1
    HAVING 100 * count(*) >= (SELECT count(*) FROM baskets)
)
SELECT small.itemset, small.crash_count,
    small.crash_count / (SELECT count(*) FROM baskets) AS support,
    count(*) FILTER (large.crash_count = small.crash_count) = 0 AS is_closed,
    count(large.itemset) = 0 AS is_maximal
FROM frequent AS small
LEFT JOIN frequent AS large
    ON len(large.itemset) > len(small.itemset) AND list_has_all(large.itemset, small.itemset)
GROUP BY small.itemset, small.crash_count

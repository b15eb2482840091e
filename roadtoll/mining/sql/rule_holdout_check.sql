-- The rules of the early baskets, measured on the late ones too.
-- uses: basket_subsets cleaned_crashes
WITH counts AS (
    SELECT itemset, count(*) FILTER (is_early) AS held, count(*) FILTER (NOT is_early) AS late,
        sum(held) FILTER (mask = 1) OVER () AS total,
        sum(late) FILTER (mask = 1) OVER () AS late_total
    FROM basket_subsets
    JOIN (
        SELECT crash_id, min(year) <= 2018 AS is_early FROM cleaned_crashes GROUP BY crash_id
    ) USING (crash_id)
    GROUP BY itemset, mask
), splits AS (
    SELECT *,
        list_filter(itemset, lambda item, place: (mask >> (place - 1)) & 1 = 1) AS antecedents,
        list_filter(itemset, lambda item, place: (mask >> (place - 1)) & 1 = 0) AS consequents
    FROM (SELECT *, unnest(range(1, (1 << len(itemset)) - 1)) AS mask FROM counts)
    WHERE 5 * held >= total
)
SELECT antecedents, consequents, rule.held / rule.total AS support,
    rule.held / x.held AS confidence, rule.held * rule.total / (x.held * y.held) AS lift,
    rule.late / nullif(rule.late_total, 0) AS late_support,
    rule.late / nullif(x.late, 0) AS late_confidence,
    rule.late * rule.late_total / nullif(x.late * y.late, 0) AS late_lift,
    rule.late > 0 AND 5 * rule.late >= rule.late_total
        AND rule.late * rule.late_total >= x.late * y.late AS still_holds
FROM splits AS rule
JOIN counts AS x ON x.itemset = antecedents
JOIN counts AS y ON y.itemset = consequents
WHERE rule.held * rule.total >= x.held * y.held AND rule.held > 0

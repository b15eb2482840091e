-- The rules among the victims of one crash.
-- uses: shared_crash_itemsets
WITH counts AS (
    SELECT * FROM shared_crash_itemsets
), splits AS (
    SELECT *,
        list_filter(itemset, lambda item, place: (mask >> (place - 1)) & 1 = 1) AS antecedents,
        list_filter(itemset, lambda item, place: (mask >> (place - 1)) & 1 = 0) AS consequents
    FROM (SELECT *, unnest(range(1, (1 << len(itemset)) - 1)) AS mask FROM counts)
    WHERE 100 * held >= total
)
SELECT antecedents, consequents, rule.held / rule.total AS support,
    rule.held / x.held AS confidence, rule.held * rule.total / (x.held * y.held) AS lift
FROM splits AS rule
JOIN counts AS x ON x.itemset = antecedents
JOIN counts AS y ON y.itemset = consequents
WHERE rule.held * rule.total >= x.held * y.held
    AND NOT regexp_matches(rule.itemset::VARCHAR, '#([4-9]|\d\d)')
    AND list_has_all(antecedents, list_transform(antecedents, lambda item: replace(replace(item, '#2', ''), '#3', '#2')))
    AND list_has_all(rule.itemset, list_transform(consequents, lambda item: replace(replace(item, '#2', ''), '#3', '#2')))

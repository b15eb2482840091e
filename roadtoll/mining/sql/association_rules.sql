-- Every split of a frequent itemset with a lift of at least 1.
-- uses: basket_subsets transactions_export
WITH counts AS (
    SELECT itemset, count(*) AS held, (SELECT count(*) FROM transactions_export) AS total
    FROM basket_subsets
    GROUP BY itemset
), splits AS (
    SELECT *,
        list_filter(itemset, lambda item, place: (mask >> (place - 1)) & 1 = 1) AS antecedents,
        list_filter(itemset, lambda item, place: (mask >> (place - 1)) & 1 = 0) AS consequents
    FROM (SELECT *, unnest(range(1, (1 << len(itemset)) - 1)) AS mask FROM counts)
    WHERE 5 * held >= total
)
SELECT antecedents, consequents, rule.held / rule.total AS support,
    rule.held / x.held AS confidence, rule.held * rule.total / (x.held * y.held) AS lift
FROM splits AS rule
JOIN counts AS x ON x.itemset = antecedents
JOIN counts AS y ON y.itemset = consequents
WHERE rule.held * rule.total >= x.held * y.held

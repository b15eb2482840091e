-- The rules within each state.
-- uses: basket_subsets transactions_export
WITH counts AS (
    SELECT state_item, itemset, count(*) AS held, total
    FROM basket_subsets
    JOIN (
        SELECT "transaction"[4] AS state_item, count(*) AS total FROM transactions_export GROUP BY 1
    ) USING (state_item)
    WHERE mask < 8
    GROUP BY ALL
), splits AS (
    SELECT *,
        list_filter(itemset, lambda item, place: (mask >> (place - 1)) & 1 = 1) AS antecedents,
        list_filter(itemset, lambda item, place: (mask >> (place - 1)) & 1 = 0) AS consequents
    FROM (SELECT *, unnest(range(1, (1 << len(itemset)) - 1)) AS mask FROM counts)
    WHERE 5 * held >= total
)
SELECT rule.state_item, antecedents, consequents, rule.held / rule.total AS support,
    rule.held / x.held AS confidence, rule.held * rule.total / (x.held * y.held) AS lift
FROM splits AS rule
JOIN counts AS x ON x.itemset = antecedents AND x.state_item = rule.state_item
JOIN counts AS y ON y.itemset = consequents AND y.state_item = rule.state_item
WHERE rule.held * rule.total >= x.held * y.held

-- The subsets that a fifth of the baskets hold.
-- uses: basket_subsets transactions_export
SELECT itemset, len(itemset)::INTEGER AS item_count, count(*) AS basket_count,
    count(*) / (SELECT count(*) FROM transactions_export) AS support
FROM basket_subsets
GROUP BY itemset
HAVING 5 * count(*) >= (SELECT count(*) FROM transactions_export)

-- Each combination of circumstances with its subsets of one to three items.
-- uses: risk_baskets
SELECT *, list_filter(items, lambda item, place: (mask >> (place - 1)) & 1 = 1) AS antecedents
FROM (SELECT *, unnest(range(1, 1 << len(items))) AS mask FROM risk_baskets)
WHERE bit_count(mask) <= 3

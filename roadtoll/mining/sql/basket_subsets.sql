-- Every non-empty subset of every basket. Masks below 8 leave the state out.
-- uses: transactions_export
SELECT crash_id, items[4] AS state_item, mask,
    list_sort(list_filter(items, lambda item, place: (mask >> (place - 1)) & 1 = 1)) AS itemset
FROM (
    SELECT crash_id, "transaction" AS items, unnest(range(1, 16)) AS mask FROM transactions_export
)

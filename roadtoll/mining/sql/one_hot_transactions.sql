-- Each basket compared with every item of the sorted vocabulary.
-- uses: transactions_export
SELECT crash_id, list_transform(words, lambda word: list_contains("transaction", word)) AS flags
FROM (
    SELECT *,
        (SELECT list_sort(list_distinct(flatten(list("transaction")))) FROM transactions_export)
            AS words
    FROM transactions_export
)

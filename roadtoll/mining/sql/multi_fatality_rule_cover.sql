-- Ten rules, each the best on the crashes that the earlier ones left.
-- uses: risk_baskets risk_subsets
WITH RECURSIVE cover(round_no, antecedents, crash_count, severe_count, picked) AS (
    SELECT 0, []::VARCHAR[], 0::BIGINT, 0::BIGINT, []::VARCHAR[][]
    UNION ALL
    SELECT * FROM (
        SELECT round_no + 1, candidate.antecedents, sum(crashes)::BIGINT, sum(severe)::BIGINT,
            list_append(picked, candidate.antecedents)
        FROM cover
        JOIN risk_subsets AS candidate
            ON len(list_filter(picked, lambda rule: list_has_all(items, rule))) = 0
        WHERE round_no < 10
        GROUP BY round_no, picked, candidate.antecedents
        HAVING sum(severe) > 0 AND 100 * sum(crashes) >= (SELECT sum(crashes) FROM risk_baskets)
        ORDER BY sum(severe) / sum(crashes) DESC, sum(crashes) DESC, len(candidate.antecedents),
            candidate.antecedents
        LIMIT 1
    )
)
SELECT round_no, antecedents, crash_count, severe_count, severe_count / crash_count AS confidence
FROM cover
WHERE round_no > 0

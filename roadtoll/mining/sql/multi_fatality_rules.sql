-- The circumstances under which crashes are severe more often than usual.
-- uses: risk_baskets risk_subsets
WITH counts AS (
    SELECT antecedents, sum(crashes)::BIGINT AS crash_count, sum(severe)::BIGINT AS severe_count,
        (SELECT sum(crashes) FROM risk_baskets) AS total,
        (SELECT sum(severe) FROM risk_baskets) AS all_severe
    FROM risk_subsets
    GROUP BY antecedents
)
SELECT antecedents, crash_count, severe_count, severe_count / total AS support,
    severe_count / crash_count AS confidence, confidence / (all_severe / total) AS lift
FROM counts
WHERE 1000 * severe_count >= total AND severe_count * total >= crash_count * all_severe

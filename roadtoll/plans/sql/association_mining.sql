-- The ten rules with the highest lift.
-- uses: association_rules
SELECT row_number() OVER (ORDER BY lift DESC, antecedents, consequents)::INTEGER AS rule_rank, *
FROM association_rules
QUALIFY rule_rank <= 10

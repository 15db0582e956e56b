-- The rule outcomes with the rows that enter and leave each rule.
-- uses: rule_outcomes, row_counts
SELECT outcome.*,
    (raw - sum(outcome.rejected) OVER (PARTITION BY table_name ORDER BY position))::BIGINT AS rows_out,
    rows_out + outcome.rejected AS rows_in
FROM rule_outcomes AS outcome JOIN row_counts USING (table_name)

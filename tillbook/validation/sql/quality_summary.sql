-- The totals of validation.
-- uses: rule_outcomes, row_counts
SELECT (SELECT sum(raw) FROM row_counts)::BIGINT AS raw,
    (SELECT sum(clean) FROM row_counts)::BIGINT AS clean,
    sum(fixed)::BIGINT AS fixed, sum(rejected)::BIGINT AS rejected, sum(flagged)::BIGINT AS flagged,
    coalesce(list(rule_id ORDER BY position) FILTER (fixed + rejected + flagged > 0), []) AS findings,
    (38 - len(findings))::INT AS quiet_checks
FROM rule_outcomes

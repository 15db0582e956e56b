-- The money behind each outcome.
-- uses: judged_transactions
SELECT coalesce(rule_id, 'CLEAN') AS outcome, count(*) AS lines, count(amount) AS priced_lines,
    coalesce(sum(amount), 0)::DOUBLE AS amount
FROM judged_transactions
GROUP BY outcome

-- The rejected rows of the other three tables.
-- uses: judged_rows
SELECT table_name, fields, rule_id, reason
FROM judged_rows
WHERE rule_id IS NOT NULL AND table_name != 'pos_transactions'

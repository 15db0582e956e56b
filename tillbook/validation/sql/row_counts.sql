-- Raw, clean and rejected rows per table.
-- uses: rule_order, judged_rows
SELECT table_name, count(fields) AS raw, count(fields) - count(rule_id) AS clean,
    count(rule_id) AS rejected
FROM (SELECT DISTINCT table_name FROM rule_order) LEFT JOIN judged_rows USING (table_name)
GROUP BY table_name

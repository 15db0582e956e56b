-- Rows delivered more than once.
-- uses: judged_rows
SELECT table_name, fields, count(*) - 1 AS copies FROM judged_rows GROUP BY ALL HAVING copies > 0

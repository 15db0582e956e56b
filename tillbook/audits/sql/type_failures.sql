-- Rows with a number that does not parse.
-- uses: judged_rows
SELECT table_name, fields, type_fault AS reason FROM judged_rows WHERE type_fault != ''

-- The rules that found something.
-- uses: rule_flow
SELECT rule_id, position, table_name, severity, fixed, rejected, flagged, rows_in, rows_out,
    rejected / rows_in AS reject_rate
FROM rule_flow
WHERE fixed + rejected + flagged > 0

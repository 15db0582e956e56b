-- One row per fix, with the raw and the final value.
-- uses: applied_fixes, judged_rows
SELECT table_name, key_values, fix.rule_id,
    CASE
        WHEN table_name = 'stores' THEN 'opening_date'
        WHEN table_name = 'inventory' THEN 'snapshot_date'
        WHEN fix.rule_id LIKE '%SPELLINGS' THEN 'customer_id'
        WHEN fix.rule_id LIKE '%KRS_TO_TRY' THEN 'selling_price'
        ELSE 'sale_date'
    END AS column_name,
    CASE column_name
        WHEN 'customer_id' THEN line.customer_id
        WHEN 'selling_price' THEN line.selling_price
        ELSE coalesce(line.sale_date, line.opening_date, line.snapshot_date)
    END AS raw_value,
    CASE column_name
        WHEN 'customer_id' THEN NULL
        WHEN 'selling_price' THEN line.lira::DOUBLE::TEXT
        ELSE line.day::TEXT
    END AS final_value,
    line.fault IS NULL AS kept
FROM applied_fixes AS fix
JOIN (SELECT DISTINCT table_name, key_values, fields FROM judged_rows) USING (fields)
JOIN (
    FROM judged_stores UNION ALL BY NAME FROM judged_transactions UNION ALL BY NAME FROM judged_inventory
) AS line USING (fields)
WHERE line.copy_number = 1

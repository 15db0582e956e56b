-- The counting events of the standing regional review, without their free-text messages.
-- uses: rule_flow, row_counts, selected_sales
SELECT list_position(['stores', 'articles', 'pos_transactions', 'inventory'], table_name) AS position,
    'load' AS stage, table_name AS subject, raw AS rows_in, raw AS rows_out
FROM row_counts
UNION ALL SELECT position + 4, 'validate', rule_id, rows_in, rows_out FROM rule_flow
UNION ALL SELECT 43, 'filter', table_name, clean, (SELECT count(*) FROM selected_sales)
FROM row_counts WHERE table_name = 'pos_transactions'

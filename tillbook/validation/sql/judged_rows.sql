-- The raw rows of all four tables in one shape.
-- uses: judged_stores, judged_articles, judged_transactions, judged_inventory
SELECT 'stores' AS table_name, [store_id] AS key_values, fields, type_fault, rule_id,
    fault[2] AS reason
FROM judged_stores
UNION ALL
SELECT 'articles', [article_id], fields, type_fault, rule_id, fault[2] FROM judged_articles
UNION ALL
SELECT 'pos_transactions', [transaction_id], fields, type_fault, rule_id, fault[2]
FROM judged_transactions
UNION ALL
SELECT 'inventory', [day::TEXT, store_id, article_id], fields, type_fault, rule_id, fault[2]
FROM judged_inventory

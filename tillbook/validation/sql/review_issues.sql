-- One row per flag, without its free-text reason.
-- uses: validate_stores, validate_articles, judged_transactions, validate_inventory
SELECT 'stores' AS table_name, 'STORES_OPENING_DATE_IN_FUTURE' AS rule_id,
    NULL::TEXT AS transaction_id, store_id, NULL::TEXT AS article_id, opening_date AS row_date,
    NULL::DATE AS original_date
FROM validate_stores WHERE opens_in_future
UNION ALL
SELECT 'articles', 'ARTICLES_COST_ABOVE_RECOMMENDED_PRICE', NULL, NULL, article_id, NULL, NULL
FROM validate_articles WHERE cost_above_price
UNION ALL
SELECT 'pos_transactions', 'TRANSACTIONS_DATE_IN_FUTURE', transaction_id, store_id, article_id, day,
    written_day
FROM judged_transactions WHERE repaired
UNION ALL
SELECT 'pos_transactions', 'TRANSACTIONS_PRICE_OUTLIER', transaction_id, store_id, article_id, day,
    NULL
FROM judged_transactions WHERE fault IS NULL AND far_from_list_price
UNION ALL
SELECT 'inventory', 'INVENTORY_STOCK_IMBALANCE', NULL, store_id, article_id, snapshot_date, NULL
FROM validate_inventory WHERE imbalanced

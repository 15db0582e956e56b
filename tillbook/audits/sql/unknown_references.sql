-- The ids that cost rows.
-- uses: judged_transactions, judged_inventory
WITH lost AS (
    SELECT table_name, if(known_store, 'article_id', 'store_id') AS column_name,
        if(known_store, article_id, store_id) AS missing_id, count(*) AS lines
    FROM (
        SELECT 'pos_transactions' AS table_name, * FROM judged_transactions
        UNION ALL BY NAME SELECT 'inventory' AS table_name, * FROM judged_inventory
    )
    WHERE rule_id LIKE '%UNKNOWN'
    GROUP BY ALL
)
SELECT table_name, column_name, missing_id,
    if(column_name = 'store_id' AND missing_id IN (SELECT store_id FROM parsed_stores)
        OR column_name = 'article_id' AND missing_id IN (SELECT article_id FROM parsed_articles),
        'rejected_master', 'absent') AS cause,
    lines
FROM lost

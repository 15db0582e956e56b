-- Every raw stock row with its first fault, as [rule, reason].
-- uses: parsed_inventory, judged_stores, judged_articles
WITH checked AS (
    SELECT line.*, article.unit_cost, store.store_id IS NOT NULL AS known_store, CASE
        WHEN line.copy_number > 1 THEN ['EXACT_COPY', 'exact copy of an earlier row']
        WHEN line.type_fault != '' THEN ['TYPES', line.type_fault]
        WHEN line.day IS NULL THEN ['DATE_FORMAT', line.date_fault]
        WHEN opening < 0
            THEN ['OPENING_STOCK_RANGE', 'opening_stock must be at least 0, got ' || opening]
        WHEN received < 0
            THEN ['RECEIVED_QTY_RANGE', 'received_qty must be at least 0, got ' || received]
        WHEN sold < 0 THEN ['SOLD_QTY_RANGE', 'sold_qty must be at least 0, got ' || sold]
        WHEN closing < 0
            THEN ['CLOSING_STOCK_RANGE', 'closing_stock must be at least 0, got ' || closing]
    END AS row_fault
    FROM parsed_inventory AS line
    LEFT JOIN (FROM judged_stores WHERE fault IS NULL) AS store USING (store_id)
    LEFT JOIN (FROM judged_articles WHERE fault IS NULL) AS article USING (article_id)
)
SELECT *,
    count(*) FILTER (row_fault IS NULL) OVER (PARTITION BY day, store_id, article_id) AS versions,
    coalesce(row_fault, CASE
        WHEN versions > 1 THEN ['KEY_CONFLICT', printf(
            'snapshot_date/store_id/article_id ''%s/%s/%s'' appears on %d rows with different values',
            day::TEXT, store_id, article_id, versions)]
        WHEN NOT known_store
            THEN ['STORE_ID_UNKNOWN', printf('store_id ''%s'' not found in stores', store_id)]
        WHEN unit_cost IS NULL
            THEN ['ARTICLE_ID_UNKNOWN', printf('article_id ''%s'' not found in articles', article_id)]
    END) AS fault,
    'INVENTORY_' || fault[1] AS rule_id
FROM checked

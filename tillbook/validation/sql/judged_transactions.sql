-- Every raw transaction row with its date after repair and its first fault, as [rule, reason].
-- uses: parsed_transactions, date_repairs, judged_stores, judged_articles
WITH checked AS (
    SELECT line.*, article.unit_cost, article.list_price,
        store.store_id IS NOT NULL AS known_store,
        repair.outcome IS NOT DISTINCT FROM 'repaired' AND line.copy_number = 1 AS repaired,
        if(repaired, repair.best.day, written_day) AS day,
        CASE
            WHEN line.copy_number > 1 THEN ['EXACT_COPY', 'exact copy of an earlier row']
            WHEN line.type_fault != '' THEN ['TYPES', line.type_fault]
            WHEN written_day IS NULL THEN ['DATE_FORMAT', line.date_fault]
            WHEN repair.outcome != 'repaired' THEN ['DATE_IN_FUTURE',
                printf('future date, and %s so no date can be inferred', if(
                    repair.outcome = 'unordered',
                    'transaction ids are not in date order', 'there is no earlier id'))]
            WHEN currency NOT IN ('TRY', 'KRS') THEN ['CURRENCY_VALUE',
                printf('currency ''%s'' is not one of: KRS, TRY', currency)]
            WHEN units <= 0 THEN ['QUANTITY_NOT_POSITIVE', 'quantity must be positive, got ' || units]
            WHEN lira <= 0 THEN ['SELLING_PRICE_RANGE',
                'selling_price must be greater than 0, got ' || lira::DOUBLE]
            WHEN discount NOT BETWEEN 0 AND 100 THEN ['DISCOUNT_PCT_RANGE',
                'discount_pct must be between 0 and 100, got ' || discount::DOUBLE]
        END AS row_fault
    FROM parsed_transactions AS line
    LEFT JOIN (FROM date_repairs WHERE as_of = '2026-09-18') AS repair USING (fields)
    LEFT JOIN (FROM judged_stores WHERE fault IS NULL) AS store USING (store_id)
    LEFT JOIN (FROM judged_articles WHERE fault IS NULL) AS article USING (article_id)
)
SELECT *,
    count(*) FILTER (row_fault IS NULL) OVER (PARTITION BY transaction_id) AS versions,
    coalesce(row_fault, CASE
        WHEN versions > 1 THEN ['KEY_CONFLICT', printf(
            'transaction_id ''%s'' appears on %d rows with different values', transaction_id, versions)]
        WHEN NOT known_store
            THEN ['STORE_ID_UNKNOWN', printf('store_id ''%s'' not found in stores', store_id)]
        WHEN unit_cost IS NULL
            THEN ['ARTICLE_ID_UNKNOWN', printf('article_id ''%s'' not found in articles', article_id)]
    END) AS fault,
    'TRANSACTIONS_' || fault[1] AS rule_id,
    abs(lira - list_price) * 2 > list_price AS far_from_list_price
FROM checked

-- Offending values, with every check run on its own.
-- uses: parsed_stores, parsed_articles, parsed_transactions, parsed_inventory
WITH tested(checks) AS (
    SELECT [
        if(area <= 0, ['STORES_AREA_SQFT_RANGE', area_sqft], NULL),
        if(store_type IN ('Express', 'Hypermarket', 'Supermarket'),
            NULL, ['STORES_STORE_TYPE_VALUE', store_type])
    ] FROM parsed_stores
    UNION ALL SELECT [
        if(unit_cost <= 0, ['ARTICLES_PURCHASE_PRICE_RANGE', purchase_price], NULL),
        if(list_price <= 0,
            ['ARTICLES_RECOMMENDED_SELLING_PRICE_RANGE', recommended_selling_price], NULL)
    ] FROM parsed_articles
    UNION ALL SELECT [
        if(currency IN ('TRY', 'KRS'), NULL, ['TRANSACTIONS_CURRENCY_VALUE', currency]),
        if(units <= 0, ['TRANSACTIONS_QUANTITY_NOT_POSITIVE', quantity], NULL),
        if(price <= 0, ['TRANSACTIONS_SELLING_PRICE_RANGE', selling_price], NULL),
        if(discount NOT BETWEEN 0 AND 100, ['TRANSACTIONS_DISCOUNT_PCT_RANGE', discount_pct], NULL)
    ] FROM parsed_transactions
    UNION ALL SELECT [
        if(opening < 0, ['INVENTORY_OPENING_STOCK_RANGE', opening_stock], NULL),
        if(received < 0, ['INVENTORY_RECEIVED_QTY_RANGE', received_qty], NULL),
        if(sold < 0, ['INVENTORY_SOLD_QTY_RANGE', sold_qty], NULL),
        if(closing < 0, ['INVENTORY_CLOSING_STOCK_RANGE', closing_stock], NULL)
    ] FROM parsed_inventory
)
SELECT finding[1] AS rule_id, finding[2] AS raw_value, count(*) AS lines,
    count(*) FILTER (broken > 1) AS lines_with_other_violations
FROM (SELECT unnest(checks) AS finding, list_count(checks) AS broken FROM tested)
WHERE finding IS NOT NULL
GROUP BY ALL

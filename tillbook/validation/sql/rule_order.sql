-- The standard rules in running order.
WITH listed(turn, table_name, prefix, names) AS (VALUES
    (1, 'stores', 'STORES_', ['EXACT_COPY', 'TYPES', 'OPENING_DATE_FORMAT', 'AREA_SQFT_RANGE',
        'STORE_TYPE_VALUE', 'KEY_CONFLICT', 'OPENING_DATE_IN_FUTURE']),
    (2, 'articles', 'ARTICLES_', ['EXACT_COPY', 'TYPES', 'PURCHASE_PRICE_RANGE',
        'RECOMMENDED_SELLING_PRICE_RANGE', 'KEY_CONFLICT', 'COST_ABOVE_RECOMMENDED_PRICE']),
    (3, 'pos_transactions', 'TRANSACTIONS_', ['EXACT_COPY', 'CUSTOMER_ID_MISSING_SPELLINGS',
        'TYPES', 'DATE_FORMAT', 'DATE_IN_FUTURE', 'CURRENCY_VALUE', 'KRS_TO_TRY',
        'QUANTITY_NOT_POSITIVE', 'SELLING_PRICE_RANGE', 'DISCOUNT_PCT_RANGE', 'KEY_CONFLICT',
        'STORE_ID_UNKNOWN', 'ARTICLE_ID_UNKNOWN', 'PRICE_OUTLIER']),
    (4, 'inventory', 'INVENTORY_', ['EXACT_COPY', 'TYPES', 'DATE_FORMAT', 'OPENING_STOCK_RANGE',
        'RECEIVED_QTY_RANGE', 'SOLD_QTY_RANGE', 'CLOSING_STOCK_RANGE', 'KEY_CONFLICT',
        'STORE_ID_UNKNOWN', 'ARTICLE_ID_UNKNOWN', 'STOCK_IMBALANCE'])
)
SELECT prefix || name AS rule_id,
    row_number() OVER (ORDER BY turn, list_position(names, name))::INT AS position,
    table_name,
    CASE
        WHEN name SIMILAR TO '.*FORMAT|.*SPELLINGS|DATE_IN_FUTURE|KRS_TO_TRY' THEN 'fix'
        WHEN name = names[-1] THEN 'flag'
        ELSE 'reject'
    END AS severity
FROM (SELECT *, unnest(names) AS name FROM listed)

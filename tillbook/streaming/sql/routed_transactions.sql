-- Every raw transaction with its outcome under the rules that judge a single row.
-- uses: judged_transactions
SELECT *, coalesce('TRANSACTIONS_' || CASE
    WHEN type_fault != '' THEN 'TYPES'
    WHEN written_day IS NULL THEN 'DATE_FORMAT'
    WHEN written_day > '2026-09-18' THEN 'DATE_IN_FUTURE'
    WHEN lira IS NULL THEN 'CURRENCY_VALUE'
    WHEN units <= 0 THEN 'QUANTITY_NOT_POSITIVE'
    WHEN lira <= 0 THEN 'SELLING_PRICE_RANGE'
    WHEN discount NOT BETWEEN 0 AND 100 THEN 'DISCOUNT_PCT_RANGE'
    WHEN NOT known_store THEN 'STORE_ID_UNKNOWN'
    WHEN unit_cost IS NULL THEN 'ARTICLE_ID_UNKNOWN'
END, 'ACCEPTED') AS outcome, outcome = 'ACCEPTED' AS accepted
FROM judged_transactions

-- The rejected transactions.
-- uses: judged_transactions
SELECT transaction_id, sale_date, store_id, article_id, quantity, selling_price, currency,
    discount_pct, customer_id, weather_condition, rule_id, fault[2] AS reason,
    if(fault[1] IN ('EXACT_COPY', 'TYPES', 'DATE_FORMAT'), NULL, day) AS known_date,
    if(known_date IS NULL OR fault[1] = 'DATE_IN_FUTURE', NULL, lira)::DOUBLE AS price_try
FROM judged_transactions
WHERE fault IS NOT NULL

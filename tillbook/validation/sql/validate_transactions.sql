-- The clean sales.
-- uses: judged_transactions
SELECT transaction_id, day AS sale_date, store_id, article_id, units AS quantity,
    lira::DOUBLE AS selling_price, 'TRY' AS currency, discount::DOUBLE AS discount_pct,
    if(walk_in, NULL, customer_id) AS customer_id, weather_condition
FROM judged_transactions
WHERE fault IS NULL

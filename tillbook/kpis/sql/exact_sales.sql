-- The clean sales with their attributes. Revenue (amount) and cost (outlay) are exact decimals.
-- uses: judged_transactions, validate_stores, validate_articles
SELECT transaction_id, store_id, store_name, region, opening_date, article_id, article_name,
    category, sub_category, brand, if(walk_in, NULL, customer_id) AS customer_id,
    units AS quantity, lira, discount, unit_cost, list_price, amount,
    unit_cost::DECIMAL(38, 10) * units AS outlay,
    day, date_trunc('week', day)::DATE AS week, strftime(day, '%Y-%m') AS month
FROM judged_transactions JOIN validate_stores USING (store_id) JOIN validate_articles USING (article_id)
WHERE fault IS NULL

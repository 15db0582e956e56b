-- The outcome of every arriving transaction.
-- uses: routed_transactions
SELECT transaction_id, store_id, article_id, outcome, if(accepted, written_day, NULL) AS sale_date,
    if(accepted, units, NULL) AS quantity, if(accepted, amount, NULL)::DOUBLE AS revenue
FROM routed_transactions

-- Lines rejected for their quantity, at clean stores.
-- uses: judged_transactions
SELECT * FROM judged_transactions WHERE fault[1] = 'QUANTITY_NOT_POSITIVE' AND known_store

-- Ids with several accepted versions.
-- uses: routed_transactions
SELECT transaction_id, count(DISTINCT fields) AS versions, count(*) AS lines,
    min(amount)::DOUBLE AS min_revenue, max(amount)::DOUBLE AS max_revenue
FROM routed_transactions
WHERE accepted
GROUP BY transaction_id
HAVING count(DISTINCT fields) > 1

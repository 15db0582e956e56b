-- The exact counts that the customer sketches estimate.
-- uses: requested_sales
SELECT request_id, count(store_id) AS transactions,
    count(store_id) - count(customer_id) AS walk_in_transactions,
    count(DISTINCT customer_id) AS customers
FROM judged_requests LEFT JOIN requested_sales USING (request_id)
WHERE status = 'ok'
GROUP BY request_id

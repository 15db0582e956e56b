-- The clean sales of the standing regional review.
-- uses: validate_transactions, enrich_sales
SELECT clean.*, region, revenue
FROM validate_transactions AS clean JOIN enrich_sales USING (transaction_id)
WHERE region IN ('Amber Coast', 'Northmoor') AND sale_date BETWEEN '2024-12-04' AND '2025-01-31'

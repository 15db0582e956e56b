-- The chain's totals.
-- uses: sales_totals
SELECT measures.* FROM sales_totals WHERE grain = ''

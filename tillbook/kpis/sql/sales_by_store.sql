-- Totals and ranks per store.
-- uses: sales_totals, validate_stores
SELECT store_id, store_name, region, measures.*,
    row_number() OVER (ORDER BY revenue_key DESC, store_id)::INT AS revenue_rank,
    row_number() OVER (ORDER BY share_key DESC NULLS LAST, revenue_key DESC, store_id)::INT
        AS margin_rank
FROM sales_totals JOIN validate_stores USING (store_id)
WHERE grain = 'store'

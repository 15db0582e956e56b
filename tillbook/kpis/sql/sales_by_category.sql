-- Totals and ranks per category.
-- uses: sales_totals
SELECT category, measures.*,
    row_number() OVER (ORDER BY revenue_key DESC, category)::INT AS revenue_rank,
    row_number() OVER (ORDER BY share_key DESC NULLS LAST, revenue_key DESC, category)::INT
        AS margin_rank
FROM sales_totals
WHERE grain = 'category'

-- The monthly store reports, with the attempt that writes each.
-- uses: sales_totals, facts_inventory_weeks
SELECT month, store_id, measures.*,
    (
        SELECT fsum(cogs) / nullif(favg(inventory_value), 0) FROM facts_inventory_weeks AS stock
        WHERE stock.store_id = totals.store_id
            AND strftime(stock.week, '%Y-%m') = month AND strftime(stock.week + 6, '%Y-%m') = month
    ) AS turnover,
    if(dense_rank() OVER (ORDER BY month) <= 2, 1, 2) AS attempt
FROM sales_totals AS totals
WHERE grain = 'month+store'

-- Totals per day, week and month.
-- uses: sales_totals
SELECT grain, coalesce(day::TEXT, week::TEXT, month) AS period, measures.*
FROM sales_totals
WHERE grain IN ('day', 'week', 'month')

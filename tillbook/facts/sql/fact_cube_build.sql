-- Row counts and control totals of the seven fact tables.
-- uses: facts_sales, facts_periods, facts_inventory_weeks, sales_vs_inventory, facts_returns
SELECT 'sales' AS fact_table, count(*) AS row_count, coalesce(fsum(revenue), 0) AS control_total
FROM facts_sales
UNION ALL SELECT 'periods_by_day', count(*), NULL FROM facts_periods
UNION ALL SELECT 'inventory', count(*), coalesce(fsum(cogs), 0) FROM facts_inventory_weeks
UNION ALL SELECT 'reconcile', count(*), coalesce(sum(inventory_sold_qty), 0) FROM sales_vs_inventory
UNION ALL SELECT 'returns', count(*), coalesce(fsum(value), 0) FROM facts_returns
UNION ALL SELECT 'stores', count(*), NULL FROM validate_stores
UNION ALL SELECT 'articles', count(*), NULL FROM validate_articles

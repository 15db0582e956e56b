-- What the page's facts add up to per table, store and month.
-- uses: facts_sales, facts_returns, facts_inventory_weeks, sales_vs_inventory, validate_stores
WITH facts(fact_table, store_id, dated, article_id, amount) AS (
    SELECT 'sales', store_id, day, article_id, revenue FROM facts_sales
    UNION ALL SELECT 'returns', store_id, day, NULL, value FROM facts_returns
    UNION ALL SELECT 'inventory', store_id, week, NULL, cogs FROM facts_inventory_weeks
    UNION ALL SELECT 'reconcile', store_id, week, NULL, inventory_sold_qty FROM sales_vs_inventory
)
SELECT fact_table, store_id, strftime(dated, '%Y-%m') AS month, region, count(*) AS row_count,
    count(DISTINCT dated) AS dates, nullif(count(DISTINCT article_id), 0) AS articles,
    sum(amount)::DOUBLE AS control_total
FROM facts JOIN validate_stores USING (store_id)
WHERE EXISTS (FROM facts_sales)
GROUP BY ALL

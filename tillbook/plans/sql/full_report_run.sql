-- The number of records in each table of a full report.
-- uses: judged_rows, review_issues, sales_totals, article_rankings
-- uses: inventory_turnover_by_store, sales_vs_inventory
SELECT output_name, count(*) AS row_count
FROM (
    SELECT 'data_quality' AS output_name FROM range(38)
    UNION ALL SELECT 'row_counts' FROM range(4)
    UNION ALL SELECT 'quarantine/' || table_name FROM judged_rows WHERE rule_id IS NOT NULL
    UNION ALL SELECT 'issues/' || table_name FROM review_issues
    UNION ALL SELECT 'kpis/summary' FROM sales_totals WHERE grain = ''
    UNION ALL SELECT 'kpis/sales_by_' || grain FROM sales_totals
        WHERE grain IN ('store', 'category', 'month', 'week', 'day')
    UNION ALL SELECT 'kpis/' || list_name FROM article_rankings
    UNION ALL SELECT 'kpis/inventory_turnover_by_store' FROM inventory_turnover_by_store
    UNION ALL SELECT 'kpis/sales_vs_inventory' FROM sales_vs_inventory
    UNION ALL SELECT 'kpis/possible_returns'
)
GROUP BY output_name

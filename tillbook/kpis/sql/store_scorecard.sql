-- All KPIs of each clean store.
-- uses: sales_by_store, facts_returns, inventory_turnover_by_store, sales_vs_inventory
SELECT store_id, store.region, store_type, coalesce(sales.revenue, 0) AS revenue, gross_margin_pct,
    coalesce(sales.revenue, 0) / area_sqft AS revenue_per_sqft,
    coalesce(sales.revenue, 0) / nullif(sum(sales.revenue) OVER (PARTITION BY store.region), 0)
        AS region_share,
    (SELECT coalesce(fsum(value), 0) FROM facts_returns WHERE store_id = store.store_id) AS return_value,
    turnover,
    (SELECT sum(difference)::BIGINT FROM sales_vs_inventory WHERE store_id = store.store_id)
        AS stock_difference
FROM validate_stores AS store
LEFT JOIN sales_by_store AS sales USING (store_id)
LEFT JOIN inventory_turnover_by_store USING (store_id)

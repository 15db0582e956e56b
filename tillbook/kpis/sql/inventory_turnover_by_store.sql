-- Turnover per store over all weeks.
-- uses: facts_inventory_weeks, validate_stores
SELECT store_id, store_name, region, count(*) AS weeks, fsum(cogs) AS cogs,
    favg(inventory_value) AS avg_inventory_value,
    fsum(cogs) / nullif(avg_inventory_value, 0) AS turnover
FROM facts_inventory_weeks JOIN validate_stores USING (store_id)
GROUP BY store_id, store_name, region

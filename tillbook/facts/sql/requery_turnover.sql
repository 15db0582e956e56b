-- Turnover per request and store.
-- uses: requested_stores, facts_inventory_weeks
SELECT request_id, store_id, count(*) AS weeks, fsum(cogs) AS cogs,
    favg(inventory_value) AS avg_inventory_value,
    fsum(cogs) / nullif(avg_inventory_value, 0) AS turnover
FROM requested_stores JOIN facts_inventory_weeks USING (store_id)
WHERE week >= first_day AND week + 6 <= last_day
GROUP BY request_id, store_id

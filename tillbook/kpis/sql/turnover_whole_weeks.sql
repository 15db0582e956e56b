-- Turnover per store over the whole weeks of the winter range.
-- uses: facts_inventory_weeks
WITH counted AS (FROM facts_inventory_weeks WHERE week >= '2024-12-04' AND week + 6 <= '2025-01-31')
SELECT store_id, count(*) AS weeks, fsum(cogs) AS cogs, favg(inventory_value) AS avg_inventory_value,
    fsum(cogs) / nullif(avg_inventory_value, 0) AS turnover,
    (SELECT count(DISTINCT week) FROM counted) AS weeks_used,
    (SELECT min(week) FROM counted) AS period_start, (SELECT max(week) + 6 FROM counted) AS period_end
FROM counted
GROUP BY store_id

-- The selectable days and the origin.
-- uses: exact_sales, facts_returns, facts_inventory_weeks
WITH covered(day) AS (
    SELECT day FROM exact_sales
    UNION ALL SELECT day FROM facts_returns
    UNION ALL SELECT unnest([week, week + 6]) FROM facts_inventory_weeks
)
SELECT least(min(day), (SELECT min(week) FROM exact_sales)) AS origin, min(day) AS first_day,
    max(day) AS last_day
FROM covered
WHERE EXISTS (FROM exact_sales)

-- Weekly revenue per store on a full calendar.
-- uses: exact_sales
WITH sums AS (
    SELECT store_id, week, sum(amount)::DOUBLE AS total FROM exact_sales GROUP BY ALL
), calendar AS (
    SELECT store_id, min(week) + unnest(range(0, max(week) - min(week) + 1, 7))::INT AS week
    FROM sums GROUP BY store_id
)
SELECT store_id, week, coalesce(total, 0) AS revenue,
    lag(revenue) OVER (PARTITION BY store_id ORDER BY week) AS previous_revenue,
    revenue / nullif(previous_revenue, 0) - 1 AS growth,
    avg(revenue) OVER (PARTITION BY store_id ORDER BY week ROWS 3 PRECEDING) AS average_4_weeks
FROM calendar LEFT JOIN sums USING (store_id, week)

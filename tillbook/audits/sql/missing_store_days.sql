-- Runs of expected days without a sale, found on a full calendar.
-- uses: exact_sales
WITH expected AS (
    SELECT store_id, last_day, first_day + unnest(range(last_day - first_day + 1))::INT AS day
    FROM (
        SELECT store_id, min(day) AS first_day, max(max(day)) OVER () AS last_day
        FROM exact_sales GROUP BY store_id
    )
), missing AS (
    SELECT *, day - row_number() OVER (PARTITION BY store_id ORDER BY day)::INT AS run
    FROM expected ANTI JOIN exact_sales USING (store_id, day)
)
SELECT store_id, min(day) AS gap_start, max(day) AS gap_end, count(*)::INT AS days,
    bool_or(day = last_day) AS still_open
FROM missing
GROUP BY store_id, run

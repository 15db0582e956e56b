-- Headline figures per request, from the sale lines.
-- uses: requested_sales, return_lines
WITH returned AS (
    SELECT request_id, count(*) AS lines, (-sum(amount))::DOUBLE AS worth
    FROM requested_stores JOIN return_lines USING (store_id)
    WHERE day BETWEEN first_day AND last_day
    GROUP BY request_id
)
SELECT request_id, count(DISTINCT store_id) AS stores, count(store_id) AS transactions,
    coalesce(sum(quantity), 0)::BIGINT AS units, coalesce(sum(amount), 0)::DOUBLE AS revenue,
    coalesce(sum(outlay), 0)::DOUBLE AS cost, coalesce(sum(amount - outlay), 0)::DOUBLE AS gross_margin,
    gross_margin / nullif(revenue, 0) AS gross_margin_pct,
    coalesce(max(lines), 0) AS return_lines, coalesce(max(worth), 0) AS return_value
FROM judged_requests LEFT JOIN requested_sales USING (request_id) LEFT JOIN returned USING (request_id)
WHERE status = 'ok'
GROUP BY request_id

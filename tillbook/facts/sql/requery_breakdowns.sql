-- Measures per request, dimension and member, from the sale lines.
-- uses: requested_sales
SELECT request_id, dimension, member, count(*) AS transactions, sum(quantity)::BIGINT AS units,
    sum(amount)::DOUBLE AS revenue, sum(outlay)::DOUBLE AS cost,
    sum(amount - outlay)::DOUBLE AS gross_margin, gross_margin / nullif(revenue, 0) AS gross_margin_pct
FROM (
    SELECT request_id, quantity, amount, outlay,
        unnest(['store', 'category', 'day', 'week', 'month']) AS dimension,
        unnest([store_id, category, day::TEXT, week::TEXT, month]) AS member
    FROM requested_sales
)
GROUP BY request_id, dimension, member

-- Measures per store and day over the distinct accepted rows.
-- uses: routed_transactions
SELECT store_id, written_day AS day, count(*) AS transactions, sum(units)::BIGINT AS units,
    sum(amount)::DOUBLE AS revenue, sum(outlay)::DOUBLE AS cost,
    sum(amount - outlay)::DOUBLE AS gross_margin, gross_margin / nullif(revenue, 0) AS gross_margin_pct
FROM (
    SELECT *, unit_cost::DECIMAL(38, 10) * units AS outlay
    FROM routed_transactions WHERE accepted AND copy_number = 1
)
GROUP BY store_id, written_day

-- The headline figures of the standing regional review.
-- uses: exact_sales, return_lines, validate_inventory, row_counts
WITH chosen AS (SELECT store_id FROM validate_stores WHERE region IN ('Amber Coast', 'Northmoor'))
SELECT count(DISTINCT store_id) AS stores, count(*) AS transactions,
    coalesce(sum(quantity), 0)::BIGINT AS units, coalesce(sum(amount), 0)::DOUBLE AS revenue,
    coalesce(sum(outlay), 0)::DOUBLE AS cost, coalesce(sum(amount - outlay), 0)::DOUBLE AS gross_margin,
    gross_margin / nullif(revenue, 0) AS gross_margin_pct,
    (
        SELECT coalesce(-sum(amount), 0)::DOUBLE FROM return_lines JOIN chosen USING (store_id)
        WHERE day BETWEEN '2024-12-04' AND '2025-01-31'
    ) AS return_value,
    (
        SELECT count(DISTINCT snapshot_date) FROM validate_inventory JOIN chosen USING (store_id)
        WHERE snapshot_date >= '2024-12-04' AND snapshot_date + 6 <= '2025-01-31'
    ) AS turnover_weeks,
    (SELECT sum(raw)::BIGINT FROM row_counts) AS raw_rows,
    (SELECT sum(rejected)::BIGINT FROM row_counts) AS rejected_rows
FROM exact_sales JOIN chosen USING (store_id)
WHERE day BETWEEN '2024-12-04' AND '2025-01-31'

-- Totals and distinct counts for every subset of region, category and month.
-- uses: exact_sales
SELECT ['region+category+month', 'region+category', 'region+month', 'region', 'category+month',
        'category', 'month', 'total'][grouping(region, category, month) + 1] AS grain,
    region, category, month, count(*) AS transactions, sum(quantity)::BIGINT AS units,
    sum(amount)::DOUBLE AS revenue, sum(outlay)::DOUBLE AS cost,
    sum(amount - outlay)::DOUBLE AS gross_margin, gross_margin / nullif(revenue, 0) AS gross_margin_pct,
    count(DISTINCT store_id) AS stores, count(DISTINCT customer_id) AS customers
FROM exact_sales
GROUP BY CUBE (region, category, month)
HAVING count(*) > 0

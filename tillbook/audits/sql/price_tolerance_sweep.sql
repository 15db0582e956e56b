-- The sales that each candidate tolerance would flag.
-- uses: exact_sales
SELECT category, leeway::DOUBLE AS tolerance, count(*) FILTER (outlier) AS flagged,
    flagged / count(*) AS flagged_share,
    coalesce(sum(amount) FILTER (outlier), 0)::DOUBLE AS flagged_revenue
FROM (
    SELECT *, abs(lira - list_price) > list_price * leeway AS outlier
    FROM (SELECT *, unnest([0.05, 0.1, 0.25, 0.5, 1.0]) AS leeway FROM exact_sales)
)
GROUP BY category, leeway

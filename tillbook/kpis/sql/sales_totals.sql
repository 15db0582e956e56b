-- The measures at each grain that a KPI uses, with exact keys for ranking.
-- uses: exact_sales
SELECT store_id, article_id, category, day, week, month,
    concat_ws('+', if(grouping(month) = 0, 'month', NULL), if(grouping(store_id) = 0, 'store', NULL),
        if(grouping(article_id) = 0, 'article', NULL), if(grouping(category) = 0, 'category', NULL),
        if(grouping(day) = 0, 'day', NULL), if(grouping(week) = 0, 'week', NULL)) AS grain,
    sum(amount) AS revenue_key, sum(amount - outlay) AS margin_key,
    (margin_key * 10000000000)::HUGEINT * 10000000000000000
        // nullif(revenue_key * 10000000000, 0)::HUGEINT AS share_key,
    {
        'transactions': count(*), 'units': sum(quantity)::BIGINT, 'revenue': revenue_key::DOUBLE,
        'cost': sum(outlay)::DOUBLE, 'gross_margin': margin_key::DOUBLE,
        'gross_margin_pct': margin_key::DOUBLE / nullif(revenue_key, 0)::DOUBLE
    } AS measures
FROM exact_sales
GROUP BY GROUPING SETS (
    (), store_id, article_id, category, day, week, month, (store_id, article_id), (month, store_id)
)
HAVING count(*) > 0

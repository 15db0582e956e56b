-- The latest stock of each store and article.
-- uses: usable_snapshots
SELECT store_id, article_id, day AS snapshot_date, count(DISTINCT closing) > 1 AS disputed,
    if(disputed, NULL, min(closing)) AS closing_stock,
    if(disputed, NULL, min(closing * unit_cost::DOUBLE)) AS stock_value
FROM (FROM usable_snapshots QUALIFY day = max(day) OVER (PARTITION BY store_id, article_id))
GROUP BY store_id, article_id, day

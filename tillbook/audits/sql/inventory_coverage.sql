-- How much of each store's trade the snapshots cover.
-- uses: exact_sales, validate_inventory
SELECT store_id, count(*) FILTER (sampled AND amount IS NOT NULL) AS sold_and_sampled,
    count(*) FILTER (sampled IS NULL) AS sold_only, count(*) FILTER (amount IS NULL) AS sampled_only,
    coalesce(sum(amount), 0)::DOUBLE AS revenue,
    coalesce(sum(amount) FILTER (sampled), 0)::DOUBLE AS covered_revenue,
    covered_revenue / nullif(revenue, 0) AS covered_share
FROM (SELECT store_id, article_id, sum(amount) AS amount FROM exact_sales GROUP BY ALL)
FULL JOIN (SELECT DISTINCT store_id, article_id, true AS sampled FROM validate_inventory)
    USING (store_id, article_id)
GROUP BY store_id

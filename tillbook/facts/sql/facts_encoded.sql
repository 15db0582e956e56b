-- The sales facts with indexes and offsets.
-- uses: facts_sales, facts_periods, facts_date_bounds
SELECT store_index::INT AS store_index, article_index::INT AS article_index,
    (day - origin)::INT AS day_offset, (week - origin)::INT AS week_offset, month, units, revenue,
    cost, transactions
FROM facts_date_bounds, facts_sales
JOIN facts_periods USING (day)
JOIN (SELECT store_id, rank() OVER (ORDER BY store_id) - 1 AS store_index FROM validate_stores)
    USING (store_id)
JOIN (SELECT article_id, rank() OVER (ORDER BY article_id) - 1 AS article_index FROM validate_articles)
    USING (article_id)

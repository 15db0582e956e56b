-- The chain's six lists.
-- uses: ranked_articles, validate_articles
SELECT list_name, rank, article_id, article_name, category, measures.*
FROM ranked_articles JOIN validate_articles USING (article_id)
WHERE store_id IS NULL

-- Totals per article.
-- uses: sales_totals, validate_articles
SELECT article_id, article_name, article.category, measures.*
FROM sales_totals JOIN validate_articles AS article USING (article_id)
WHERE grain = 'article'

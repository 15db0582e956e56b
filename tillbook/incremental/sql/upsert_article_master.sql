-- The article master after all valid updates.
-- uses: validate_articles, valid_article_updates
WITH history AS (
    SELECT *, row_number() OVER (ORDER BY changed_at NULLS FIRST, update_id) AS turn
    FROM (FROM validate_articles UNION ALL BY NAME FROM valid_article_updates)
)
SELECT article_id, coalesce(arg_max(article_name, turn), '') AS article_name,
    coalesce(arg_max(category, turn), '') AS category,
    coalesce(arg_max(sub_category, turn), '') AS sub_category,
    coalesce(arg_max(brand, turn), '') AS brand, arg_max(purchase_price, turn) AS purchase_price,
    arg_max(recommended_selling_price, turn) AS recommended_selling_price,
    count(update_id) AS updates, arg_max(update_id, turn) AS last_update_id
FROM history
GROUP BY article_id

-- The clean articles.
-- uses: judged_articles
SELECT article_id, article_name, category, sub_category, brand, unit_cost::DOUBLE AS purchase_price,
    list_price::DOUBLE AS recommended_selling_price, unit_cost > list_price AS cost_above_price
FROM judged_articles
WHERE fault IS NULL

-- Each store's six lists.
-- uses: ranked_articles
SELECT store_id, list_name, rank, article_id, measures.units, measures.revenue,
    measures.gross_margin, measures.gross_margin_pct
FROM ranked_articles
WHERE store_id IS NOT NULL

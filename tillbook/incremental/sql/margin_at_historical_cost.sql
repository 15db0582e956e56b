-- Margins with each sale costed at the purchase price of its day.
-- uses: exact_sales, valid_article_updates
SELECT category, month, count(*) AS transactions, count(price_then) AS recosted_transactions,
    sum(amount)::DOUBLE AS revenue, sum(outlay)::DOUBLE AS cost,
    sum(coalesce(price_then * quantity, outlay))::DOUBLE AS historical_cost,
    (revenue - historical_cost) / nullif(revenue, 0) AS historical_margin_pct
FROM (
    SELECT *, (
        SELECT purchase_price::DECIMAL(38, 6) FROM valid_article_updates
        WHERE article_id = sale.article_id AND changed_at < sale.day::TIMESTAMP
        ORDER BY changed_at DESC, update_id DESC LIMIT 1
    ) AS price_then
    FROM exact_sales AS sale
)
GROUP BY category, month

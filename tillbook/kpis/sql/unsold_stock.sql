-- Latest stock without a recent sale.
-- uses: validate_inventory, validate_articles, exact_sales
WITH latest AS (
    FROM validate_inventory
    QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY store_id, article_id)
)
SELECT store_id, article_id, snapshot_date, closing_stock, closing_stock * purchase_price AS stock_value,
    (
        SELECT max(day) FROM exact_sales
        WHERE store_id = latest.store_id AND article_id = latest.article_id AND day < snapshot_date - 21
    ) AS last_sale
FROM latest JOIN validate_articles USING (article_id)
WHERE closing_stock > 0 AND NOT EXISTS (
    FROM exact_sales
    WHERE store_id = latest.store_id AND article_id = latest.article_id
        AND day BETWEEN snapshot_date - 21 AND snapshot_date + 6
)

-- Units sold by the snapshots and by the tills.
-- uses: validate_inventory, exact_sales
SELECT store_id, week, count(*) AS articles, sum(sold_qty)::BIGINT AS inventory_sold_qty,
    coalesce(sum(rung_up), 0)::BIGINT AS transaction_units,
    transaction_units - inventory_sold_qty AS difference
FROM (SELECT *, snapshot_date AS week FROM validate_inventory)
LEFT JOIN (SELECT store_id, article_id, week, sum(quantity) AS rung_up FROM exact_sales GROUP BY ALL)
    USING (store_id, article_id, week)
GROUP BY store_id, week

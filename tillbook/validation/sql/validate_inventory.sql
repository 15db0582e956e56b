-- The clean snapshots.
-- uses: judged_inventory
SELECT day AS snapshot_date, store_id, article_id, opening AS opening_stock,
    received AS received_qty, sold AS sold_qty, closing AS closing_stock,
    opening::HUGEINT + received - sold != closing AS imbalanced
FROM judged_inventory
WHERE fault IS NULL

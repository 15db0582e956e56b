-- Snapshots that do not add up.
-- uses: validate_inventory
SELECT snapshot_date, store_id, article_id,
    opening_stock + received_qty - sold_qty AS expected_closing, closing_stock,
    closing_stock - expected_closing AS difference,
    printf('opening %d + received %d - sold %d = %d, but closing is %d',
        opening_stock, received_qty, sold_qty, expected_closing, closing_stock) AS reason
FROM validate_inventory
WHERE imbalanced

-- The comparison of stock and sales per request.
-- uses: requested_stores, sales_vs_inventory
SELECT request_id, sales_vs_inventory.*
FROM requested_stores JOIN sales_vs_inventory USING (store_id)
WHERE week >= first_day AND week + 6 <= last_day

-- One row per valid request and selected sale line.
-- uses: requested_stores, exact_sales
SELECT * FROM requested_stores JOIN exact_sales USING (store_id) WHERE day BETWEEN first_day AND last_day

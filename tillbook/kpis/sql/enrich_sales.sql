-- The clean sales with money, periods and attributes.
-- uses: exact_sales
SELECT transaction_id, store_id, store_name, region, article_id, article_name, category,
    sub_category, brand, quantity, amount::DOUBLE AS revenue, outlay::DOUBLE AS cost,
    (amount - outlay)::DOUBLE AS gross_margin, day, week, month
FROM exact_sales

-- Sales far from the recommended price.
-- uses: exact_sales
SELECT transaction_id, day AS sale_date, store_id, article_id, lira::DOUBLE AS selling_price,
    list_price::DOUBLE AS recommended_selling_price,
    lira::DOUBLE / list_price::DOUBLE - 1 AS deviation,
    if(lira > list_price, 'above', 'below') AS direction
FROM exact_sales
WHERE abs(lira - list_price) * 2 > list_price

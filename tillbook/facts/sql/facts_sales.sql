-- Sales per store, article and day.
-- uses: exact_sales
SELECT store_id, article_id, day, sum(quantity)::BIGINT AS units, sum(amount)::DOUBLE AS revenue,
    sum(outlay)::DOUBLE AS cost, count(*) AS transactions
FROM exact_sales
GROUP BY ALL

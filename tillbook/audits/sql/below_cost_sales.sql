-- Losses per article and cause.
-- uses: exact_sales
SELECT article_id,
    if(list_price < unit_cost, 'list_price', if(lira < unit_cost, 'till_price', 'discount')) AS cause,
    count(*) AS transactions, sum(quantity)::BIGINT AS units, count(DISTINCT store_id) AS stores,
    sum(outlay - amount)::DOUBLE AS loss
FROM exact_sales
WHERE amount < outlay
GROUP BY ALL

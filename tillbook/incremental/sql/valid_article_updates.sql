-- Each valid article update once, with typed prices.
SELECT DISTINCT * REPLACE (
    try_cast(purchase_price AS DOUBLE) AS purchase_price,
    try_cast(recommended_selling_price AS DOUBLE) AS recommended_selling_price
)
FROM article_updates
WHERE article_id != '' AND len([
    text FOR text IN [purchase_price, recommended_selling_price]
    IF text SIMILAR TO '[\s0-9eE.+-]+' AND isfinite(try_cast(text AS DOUBLE)) AND try_cast(text AS DOUBLE) > 0
]) = 2

-- The least-squares line of quantity on discount per category.
-- uses: exact_sales
SELECT category, count(*) AS transactions,
    if(count(DISTINCT discount) > 1, regr_intercept(quantity, discount), NULL) AS intercept,
    if(count(DISTINCT discount) > 1, regr_slope(quantity, discount), NULL) AS slope,
    if(count(DISTINCT discount) > 1 AND count(DISTINCT quantity) > 1, regr_r2(quantity, discount), NULL)
        AS r_squared
FROM exact_sales
GROUP BY category

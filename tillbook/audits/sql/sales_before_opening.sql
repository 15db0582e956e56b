-- Stores that traded before they opened.
-- uses: exact_sales
SELECT store_id, opening_date, min(day) AS first_sale,
    count(*) FILTER (day < opening_date) AS early_transactions,
    (sum(amount) FILTER (day < opening_date))::DOUBLE AS early_revenue,
    early_transactions / count(*) AS early_share
FROM exact_sales
GROUP BY store_id, opening_date
HAVING early_transactions > 0
